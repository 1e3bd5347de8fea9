"""KPI tables over valid trips match their SQL statement."""

from __future__ import annotations

import pytest

from tablegate.plans import gold
from tests.oracle import assert_same_rows, duck

CASES = [
    (gold.daily_revenue_report, gold.DAILY_REVENUE_SQL),
    (gold.hourly_demand_report, gold.HOURLY_DEMAND_SQL),
    (gold.revenue_efficiency_report, gold.REVENUE_EFFICIENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_kpi_matches_sql(spark, sf_mid, job, sql):
    got = job(spark, sf_mid).collect()
    assert_same_rows(got, duck(sf_mid, sql), ordered=True)


def test_hours_add_up_to_days(spark, sf_small):
    daily = {r.pickup_date: r.trip_count for r in gold.daily_revenue_report(spark, sf_small).collect()}
    hourly: dict = {}
    for r in gold.hourly_demand_report(spark, sf_small).collect():
        hourly[r.pickup_date] = hourly.get(r.pickup_date, 0) + r.trip_count
    assert daily == hourly


def test_daily_tables_agree_on_count_and_revenue(spark, sf_mid):
    daily = {r.pickup_date: (r.trip_count, r.total_revenue) for r in gold.daily_revenue_report(spark, sf_mid).collect()}
    eff = {r.pickup_date: (r.trip_count, r.total_revenue)
           for r in gold.revenue_efficiency_report(spark, sf_mid).collect()}
    assert daily == eff


def test_gold_from_hourly_partials_equals_direct_tables(spark, sf_small):
    from tablegate.plans.inputs import valid_trips
    valid = valid_trips(spark, sf_small)
    rolled = gold.gold_from_partials(gold.hourly_partials(valid))
    direct = {"daily_revenue": gold.daily_revenue(valid), "hourly_demand": gold.hourly_demand(valid),
              "revenue_efficiency": gold.revenue_efficiency(valid)}
    for name, table in rolled.items():
        assert_same_rows(table.collect(), direct[name].collect(), ordered=True)


def test_results_do_not_depend_on_the_session_zone(spark, sf_mid):
    from tablegate.plans import silver, zones
    cases = [(gold.hourly_demand_report, gold.HOURLY_DEMAND_SQL),
             (silver.rejection_rate_daily, silver.REJECTION_RATE_DAILY_SQL),
             (zones.top_routes_daily, zones.TOP_ROUTES_DAILY_SQL)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in cases:
            assert_same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
