"""Queries on the small copy of the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tablegate.plans import checks, gold, payments, profiling, resends, silver, zones
from tests.oracle import assert_same_rows, duck

CASES = [
    (gold.daily_revenue_report, gold.DAILY_REVENUE_SQL),
    (gold.hourly_demand_report, gold.HOURLY_DEMAND_SQL),
    (gold.revenue_efficiency_report, gold.REVENUE_EFFICIENCY_SQL),
    (silver.rule_hit_counts, silver.RULE_HIT_COUNTS_SQL),
    (silver.rejection_breakdown, silver.REJECTION_BREAKDOWN_SQL),
    (silver.quality_suite_all_rows, silver.QUALITY_SUITE_ALL_ROWS_SQL),
    (silver.pickup_month_profile, silver.PICKUP_MONTH_PROFILE_SQL),
    (zones.zone_daily_demand, zones.ZONE_DAILY_DEMAND_SQL),
    (zones.borough_flow_matrix, zones.BOROUGH_FLOW_MATRIX_SQL),
    (zones.top_routes_daily, zones.TOP_ROUTES_DAILY_SQL),
    (zones.orphan_zone_check, zones.ORPHAN_ZONE_CHECK_SQL),
    (zones.dedup_daily_revenue, zones.DEDUP_DAILY_REVENUE_SQL),
    (profiling.profile_missing, profiling.PROFILE_MISSING_SQL),
    (profiling.profile_duplicate_rows, profiling.PROFILE_DUPLICATE_ROWS_SQL),
    (checks.trip_key_duplicate_check, checks.TRIP_KEY_DUPLICATE_CHECK_SQL),
    (checks.lineitem_key_duplicates, checks.LINEITEM_KEY_DUPLICATES_SQL),
    (checks.document_text_duplicates, checks.DOCUMENT_TEXT_DUPLICATES_SQL),
    (checks.events_value_checks, checks.EVENTS_VALUE_CHECKS_SQL),
    (resends.resend_classification, resends.RESEND_CLASSIFICATION_SQL),
    (resends.silver_upsert_resends, resends.SILVER_UPSERT_RESENDS_SQL),
    (payments.payment_mix_daily, payments.PAYMENT_MIX_DAILY_SQL),
    (payments.tip_share_by_pickup_zone, payments.TIP_SHARE_BY_PICKUP_ZONE_SQL),
    (payments.store_and_forward_share, payments.STORE_AND_FORWARD_SHARE_SQL),
    (silver.schema_drift_conform, silver.SCHEMA_DRIFT_CONFORM_SQL),
    (resends.gold_incremental_refresh, resends.GOLD_INCREMENTAL_REFRESH_SQL),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", None))
def test_odd_tables_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duck(odd, sql))


def test_odd_distinct_estimates_within_bound(spark, odd):
    for r in profiling.approx_distinct_profile(spark, odd).collect():
        (exact, non_null), = duck(odd, f'SELECT count(DISTINCT "{r.column_name}"), count("{r.column_name}") '
                                       f'FROM trip_records')
        assert r.non_null_count == non_null
        assert abs(r.approx_distinct - exact) <= 0.05 * exact and r.approx_distinct <= non_null, r.column_name


def test_odd_route_percentiles_rank_bounds(spark, odd):
    from tablegate.plans.trips import silver_sql
    got = {(r.pickup_location_id, r.dropoff_location_id): r
           for r in zones.route_duration_percentiles(spark, odd).collect()}
    groups = duck(odd, f"""WITH {silver_sql()}
        SELECT pickup_location_id, dropoff_location_id, list(trip_duration_minutes ORDER BY trip_duration_minutes)
        FROM valid GROUP BY 1, 2""")
    assert len(groups) == len(got)
    for pu, do, values in groups:
        row, n = got[(pu, do)], len(values)
        assert row.trip_count == n
        for q, v in ((0.5, row.median_duration_minutes), (0.9, row.p90_duration_minutes)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - q * n) <= n / 1000 + 1 for r in ranks)
