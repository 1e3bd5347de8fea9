"""Weekly trend, vehicle balance, fare audit, version history and silver looks match their SQL or their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from tablegate.plans import feed, gold, layers, payments, profiling, zones
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (gold.revenue_trend_weekly, gold.REVENUE_TREND_WEEKLY_SQL),
    (zones.zone_vehicle_balance, zones.ZONE_VEHICLE_BALANCE_SQL),
    (payments.fare_component_audit, payments.FARE_COMPONENT_AUDIT_SQL),
], ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql), abs_tol=1e-6)


def test_version_history_matches_sql(spark, sf_mid):
    found = feed.trip_version_history(spark, sf_mid).select("trip_id", "revision", "valid_from", "valid_to", "is_current")
    assert_same_rows(found.collect(), duck(sf_mid, feed.TRIP_VERSIONS_SQL))


def test_overtaken_and_repeated_reports_are_no_versions(spark):
    def at(hour):
        return dt.datetime(2024, 3, 1, hour)
    reports = [(1, 0, at(5), "a"), (1, 0, at(7), "a"), (1, 2, at(6), "c"), (1, 1, at(8), "b"), (2, 1, at(5), "y"), (2, 0, at(5), "x")]
    found = feed.versions(spark.createDataFrame(reports, "trip_id long, revision int, received_at timestamp_ntz, note string"))
    assert sorted(tuple(r) for r in found.collect() if r["is_current"]) == [
        (1, 2, at(6), None, True, "c"), (2, 1, at(5), None, True, "y")]
    assert [tuple(r) for r in found.collect() if not r["is_current"]] == [(1, 0, at(5), at(6), False, "a")]


def test_looks_at_stored_silver(spark, sf_small, capsys):
    sample = profiling.silver_sample_rows(spark, sf_small).collect()
    assert sorted((r["layer"], r["rejection_reason"] is None) for r in sample) == [("rejected", False)] * 10 + [("valid", True)] * 5
    stats = {r["column_name"]: r for r in profiling.silver_timestamp_stats(spark, sf_small).collect()}
    summary = layers.quality_summary(spark, sf_small).first()
    assert '"quality_status"' in capsys.readouterr().out
    assert stats["pickup_ts"]["count"] == stats["dropoff_ts"]["count"] == summary["silver_rows"]
    assert stats["pickup_ts"]["min"] <= stats["pickup_ts"]["p25"] <= stats["pickup_ts"]["p50"] <= stats["pickup_ts"]["max"]
