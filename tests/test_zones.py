"""Zone and borough demand queries match their SQL statements and laws."""

from __future__ import annotations

import pytest

from tablegate.plans import gold, zones
from tablegate.plans.trips import silver_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (zones.zone_daily_demand, zones.ZONE_DAILY_DEMAND_SQL, True),
    (zones.zone_hourly_demand, zones.ZONE_HOURLY_DEMAND_SQL, True),
    (zones.borough_flow_matrix, zones.BOROUGH_FLOW_MATRIX_SQL, True),
    (zones.borough_revenue_efficiency, zones.BOROUGH_REVENUE_EFFICIENCY_SQL, True),
    (zones.daily_revenue_by_vendor, zones.DAILY_REVENUE_BY_VENDOR_SQL, True),
    (zones.top_routes_daily, zones.TOP_ROUTES_DAILY_SQL, True),
    (zones.orphan_zone_check, zones.ORPHAN_ZONE_CHECK_SQL, False),
    (zones.dedup_daily_revenue, zones.DEDUP_DAILY_REVENUE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda x: getattr(x, "__name__", None))
def test_zone_query_matches_sql(spark, sf_mid, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql), ordered=ordered)


def test_enriched_keeps_every_valid_trip(spark, sf_mid):
    got = zones.silver_zone_enriched(spark, sf_mid)
    expected = duck(sf_mid, f"""WITH {silver_sql()}
        SELECT v.pickup_ts, v.dropoff_ts, v.total_amount, p.Zone, p.Borough, d.Zone, d.Borough
        FROM valid v LEFT JOIN taxi_zones p ON v.pickup_location_id = p.LocationID
                     LEFT JOIN taxi_zones d ON v.dropoff_location_id = d.LocationID""")
    rows = got.select("pickup_ts", "dropoff_ts", "total_amount", "pickup_zone", "pickup_borough",
                      "dropoff_zone", "dropoff_borough").collect()
    assert_same_rows(rows, expected, abs_tol=1e-12)
    assert len(got.columns) == 23


def test_approx_median_rank_bound(spark, sf_mid):
    got = {(r.pickup_date, r.pickup_hour): r for r in zones.approx_hourly_duration_median(spark, sf_mid).collect()}
    values = duck(sf_mid, f"""WITH {silver_sql()}
        SELECT pickup_date, pickup_hour, list(trip_duration_minutes ORDER BY trip_duration_minutes)
        FROM valid GROUP BY 1, 2""")
    assert len(values) == len(got)
    for day, hour, sorted_vals in values:
        row = got[(day, hour)]
        n = len(sorted_vals)
        assert row.trip_count == n
        ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == row.median_duration_minutes]
        assert ranks and any(abs(r - 0.5 * n) <= 0.01 * n + 1 for r in ranks)


def test_vendor_days_add_up(spark, sf_small):
    daily = {r.pickup_date: r.trip_count for r in gold.daily_revenue_report(spark, sf_small).collect()}
    split: dict = {}
    for r in zones.daily_revenue_by_vendor(spark, sf_small).collect():
        split[r.pickup_date] = split.get(r.pickup_date, 0) + r.trip_count
    assert daily == split


def test_route_duration_percentiles_rank_bounds(spark, sf_mid):
    got = {(r.pickup_location_id, r.dropoff_location_id): r
           for r in zones.route_duration_percentiles(spark, sf_mid).collect()}
    values = duck(sf_mid, f"""WITH {silver_sql()}
        SELECT pickup_location_id, dropoff_location_id, list(trip_duration_minutes ORDER BY trip_duration_minutes)
        FROM valid GROUP BY 1, 2""")
    assert len(values) == len(got)
    for pu, do, sorted_vals in values:
        row = got[(pu, do)]
        n = len(sorted_vals)
        assert row.trip_count == n
        for q, v in ((0.5, row.median_duration_minutes), (0.9, row.p90_duration_minutes)):
            ranks = [i + 1 for i, x in enumerate(sorted_vals) if x == v]
            assert ranks and any(abs(r - q * n) <= n / 1000 + 1 for r in ranks), (pu, do, q)
