"""Stopped appends and merges, gated refreshes and tables kept as folders of part files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablegate.plans import models, profiling, refresh, resends
from tablegate.plans.trips import valid
from tablegate.sources.tables import read_json_marker, read_table, write_json_marker, write_table


@pytest.fixture()
def in_parts(spark, sf_small, scratch_dir):
    """The raw trip tables, each as a folder of three part files."""
    for table in ("trip_records", "trip_resends", "taxi_zones"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    return scratch_dir


def test_an_append_that_stopped_part_way_adds_the_missing_rows(spark, sf_small, scratch_dir):
    layout = refresh.Layout(os.path.join(scratch_dir, "append"))
    source = f"{sf_small}/trip_resends.parquet"
    refresh.bronze_stage(spark, f"{sf_small}/trip_records.parquet", layout, "one")
    before, delivered = read_table(spark, layout.bronze).count(), spark.read.parquet(source).count()
    resends.append_to_bronze(spark, source, layout)
    landed = read_table(spark, layout.bronze).filter(F.col("source_file").endswith("trip_resends.parquet")).limit(40)
    write_table(landed, os.path.join(scratch_dir, "landed"))
    refresh.bronze_stage(spark, f"{sf_small}/trip_records.parquet", layout, "two")
    write_table(read_table(spark, os.path.join(scratch_dir, "landed")), layout.bronze, mode="append")
    assert resends.append_to_bronze(spark, source, layout) == delivered - 40
    assert resends.append_to_bronze(spark, source, layout) == 0
    assert read_table(spark, layout.bronze).count() == before + delivered


def test_a_merge_that_stopped_while_copying_is_finished(spark, sf_small, scratch_dir):
    layout = refresh.Layout(os.path.join(scratch_dir, "merge"))
    source = f"{sf_small}/trip_resends.parquet"
    refresh.bronze_stage(spark, f"{sf_small}/trip_records.parquet", layout, "one")
    refresh.silver_stage(spark, layout, "one")
    resends.upsert_silver(spark, source, layout)
    want = refresh.stored_silver_with_reason(spark, layout).count()
    write_table(read_table(spark, layout.silver_rejected).drop("rejection_reason").limit(1), layout.silver_valid)
    marker = read_json_marker(spark, layout.state("merge"))
    write_json_marker(spark, layout.state("merge"), marker | {"state": "staged"})
    resends.upsert_silver(spark, source, layout)
    assert refresh.stored_silver_with_reason(spark, layout).count() == want


def test_a_merge_stages_no_columns_that_it_works_out_again(spark, sf_small, scratch_dir):
    layout = refresh.Layout(os.path.join(scratch_dir, "merge"), by_day=True, bronze_by_day=False)
    refresh.bronze_stage(spark, f"{sf_small}/trip_records.parquet", layout, "one")
    refresh.silver_stage(spark, layout, "one")
    before = [read_table(spark, path).columns for path in (layout.silver_valid, layout.silver_rejected)]
    stage = resends.upsert_silver(spark, f"{sf_small}/trip_resends.parquet", layout)["stage"]
    assert not set(refresh.trips.MEASURED_COLUMNS) & set(read_table(spark, f"{stage}/silver").columns)
    assert [read_table(spark, path).columns for path in (layout.silver_valid, layout.silver_rejected)] == before


def test_a_failed_gate_still_holds_when_the_refresh_is_resumed(spark, sf_small, scratch_dir):
    layout = refresh.Layout(os.path.join(scratch_dir, "gate"))
    source = os.path.join(scratch_dir, "trip.parquet")
    raw = spark.read.parquet(f"{sf_small}/trip_records.parquet")
    good = valid(refresh.trips.to_silver(raw, lineage=False)).select("pickup_ts").first()[0]
    # Valid by the quarantine rules, but below the least distance that the quality suite accepts.
    (raw.filter(F.col("tpep_pickup_datetime") == F.lit(good).cast("timestamp_ntz")).filter("passenger_count BETWEEN 1 AND 6 AND fare_amount > 0")
     .withColumn("trip_distance", F.lit(5e-7)).limit(1).write.parquet(source))
    with pytest.raises(refresh.QualityGateError):
        refresh.full_refresh(spark, source, layout, fail_on_quality=True)
    with pytest.raises(refresh.QualityGateError):
        refresh.resume_refresh(spark, source, layout)
    assert not os.path.exists(layout.gold("daily_revenue"))


def test_files_without_rows_are_listed(spark, in_parts):
    spark.read.parquet(f"{in_parts}/taxi_zones.parquet").limit(0).coalesce(1).write.mode("append").parquet(f"{in_parts}/taxi_zones.parquet")
    files = [name for table in ("trip_records", "trip_resends", "taxi_zones")
             for name in os.listdir(f"{in_parts}/{table}.parquet") if name.endswith(".parquet")]
    rows = profiling.profile_source_files(spark, in_parts).collect()
    assert sorted(r["file_name"] for r in rows) == sorted(files)
    assert min(r["row_count"] for r in rows) == 0


def test_fares_are_estimated_despite_nan_and_without_training_data(spark, sf_small):
    trips = valid(refresh.trips.to_silver(spark.read.parquet(f"{sf_small}/trip_records.parquet"), lineage=False))
    some = trips.withColumn("fare_amount", F.when(F.dayofmonth("pickup_date") == 3, float("nan")).otherwise(F.col("fare_amount")))
    split, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    assert models.fare_estimate(some, split, end).filter("isnan(predicted_fare)").count() == 0
    later = trips.filter(F.col("pickup_date") >= F.lit(split))
    assert {r[0] for r in models.fare_estimate(later, split, end).select("predicted_fare").distinct().collect()} == {models.DEFAULT_FARE}
