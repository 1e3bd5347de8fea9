"""Silver analyses and the stored layers match their SQL statements and laws."""

from __future__ import annotations

import pytest

from tablegate.plans import layers, silver
from tablegate.plans.trips import silver_sql, reason_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (silver.rejection_rate_by_vendor, silver.REJECTION_RATE_BY_VENDOR_SQL, True),
    (silver.rejection_rate_daily, silver.REJECTION_RATE_DAILY_SQL, True),
    (silver.pickup_month_profile, silver.PICKUP_MONTH_PROFILE_SQL, True),
    (silver.rule_hit_counts, silver.RULE_HIT_COUNTS_SQL, True),
    (silver.rejection_breakdown, silver.REJECTION_BREAKDOWN_SQL, True),
    (silver.quality_suite_all_rows, silver.QUALITY_SUITE_ALL_ROWS_SQL, True),
    (silver.schema_drift_conform, silver.SCHEMA_DRIFT_CONFORM_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda x: getattr(x, "__name__", None))
def test_silver_analysis_matches_sql(spark, sf_mid, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql), ordered=ordered, abs_tol=1e-12)


def test_silver_transform_round_trip(spark, sf_small):
    stored = layers.silver_transform(spark, sf_small)
    got = stored.drop("ingest_timestamp", "source_file").collect()
    sql = f"WITH {silver_sql()} SELECT * EXCLUDE (rejected), {reason_sql()} AS rejection_reason FROM silver"
    assert_same_rows(got, duck(sf_small, sql), abs_tol=1e-12)
    files = {r.source_file.rsplit("/", 1)[-1] for r in stored.select("source_file").distinct().collect()}
    assert files == {"trip_records.parquet"}
    assert stored.filter("ingest_timestamp IS NULL").count() == 0


def test_layer_counts_add_up(spark, sf_small):
    counts = {r.layer: r.row_count for r in layers.layer_row_counts(spark, sf_small).collect()}
    assert counts["raw"] == counts["bronze"] == 4022
    assert counts["silver_valid"] + counts["silver_rejected"] == counts["bronze"]


def test_quality_report_matches_suite_sql(spark, sf_small):
    report = layers.silver_quality_report(spark, sf_small).first()
    expected = duck(sf_small, silver.QUALITY_SUITE_VALID_ROWS_SQL)
    got = [(i + 1, c.check_name, c.status, c.failed_count, c.total_count, c.failure_rate)
           for i, c in enumerate(report.checks)]
    assert_same_rows(got, expected, ordered=True, abs_tol=1e-12)
    assert report.summary.total_checks == 16
    assert report.summary.failed_checks == sum(c.status == "FAIL" for c in report.checks)
    assert report.summary.silver_rows == report.checks[0].total_count


def test_full_refresh_counts(spark, sf_small):
    rows = {r.table_name: r.row_count for r in layers.full_refresh(spark, sf_small).collect()}
    assert rows["bronze"] == rows["silver_valid"] + rows["silver_rejected"]
    assert rows["quality_report"] == 1
    assert rows["daily_revenue"] == rows["revenue_efficiency"]


def test_partitioned_valid_prunes_and_survives_empty_input(spark, sf_small, scratch_dir):
    import os

    from pyspark.sql import functions as F

    path = os.path.join(scratch_dir, "valid_by_date")
    layers.write_partitioned_valid(spark, os.path.join(sf_small, "trip_records.parquet"), path)
    day = spark.read.parquet(path).filter(F.col("pickup_date") == "2024-01-15")
    assert "PartitionFilters: [isnotnull(pickup_date" in day._jdf.queryExecution().executedPlan().toString()
    (expected,), = duck(sf_small, f"WITH {silver_sql()} SELECT count(*) FROM valid "
                                  "WHERE pickup_date = DATE '2024-01-15'")
    assert day.count() == expected

    empty_source = os.path.join(scratch_dir, "empty_trips.parquet")
    spark.read.parquet(os.path.join(sf_small, "trip_records.parquet")).limit(0).write.parquet(empty_source)
    empty_path = os.path.join(scratch_dir, "empty_valid")
    layers.write_partitioned_valid(spark, empty_source, empty_path)
    back = spark.read.parquet(empty_path)
    assert back.count() == 0 and len(back.columns) == 19
