"""Tables stored by day: merges, republished months and gold refreshes write only the days that change."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablegate.plans import gold, layers, refresh, republish, resends, trips
from tablegate.sources.tables import DAY, read_table, stored_format
from tests.oracle import assert_same_rows, duck
from tests.test_rules_edge_cases import RAW_SCHEMA, T0, trip


def files(root: str, but: set[str] = frozenset()) -> dict[str, int]:
    """Data files below ``root`` with their times, without the folders of the days in ``but``."""
    return {str(path): path.stat().st_mtime_ns for path in Path(root).rglob("part-*")
            if not any(f"{DAY}={day}" in str(path) for day in but)}


@pytest.fixture(scope="module")
def lake(spark, sf_small, tmp_path_factory):
    """A full refresh stored by day."""
    layout = refresh.Layout(str(tmp_path_factory.mktemp("lake")), by_day=True)
    refresh.full_refresh(spark, f"{sf_small}/trip_records.parquet", layout)
    return layout


def delivery(spark, folder: str, where: str, path: str) -> str:
    """A later delivery that holds some of the resent trips only."""
    spark.read.parquet(f"{folder}/trip_resends.parquet").where(where).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def test_a_republished_month_leaves_all_other_files_alone(spark, sf_small, lake):
    february = {f"2024-02-{day:02}" for day in range(1, 30)}
    before = files(lake.root, february)
    republish.republish_month(spark, f"{sf_small}/trip_resends.parquet", 2024, 2, lake)
    assert before and {path: at for path, at in files(lake.root, february).items() if "/_" not in path} == {
        path: at for path, at in before.items() if "/_" not in path}
    once = republish.stored_days(spark, lake).collect()
    assert_same_rows(once, duck(sf_small, republish.MONTH_REPUBLISH_SQL), ordered=True, abs_tol=1e-9)
    republish.republish_month(spark, f"{sf_small}/trip_resends.parquet", 2024, 2, lake)
    assert republish.stored_days(spark, lake).collect() == once


def test_days_without_trips_in_the_new_file_are_emptied(spark, sf_small, lake, scratch_dir):
    source = delivery(spark, sf_small, "tpep_pickup_datetime >= '2024-03-30'", os.path.join(scratch_dir, "march"))
    republish.republish_month(spark, source, 2024, 3, lake)
    march = read_table(spark, lake.bronze).where("tpep_pickup_datetime >= '2024-03-01' AND tpep_pickup_datetime < '2024-04-01'")
    assert march.count() == spark.read.parquet(source).where("tpep_pickup_datetime < '2024-04-01'").count() > 0
    assert read_table(spark, lake.gold("daily_revenue")).where("pickup_date BETWEEN '2024-03-01' AND '2024-03-29'").count() == 0
    valid = read_table(spark, lake.silver_valid)
    for name, (keys, measures) in gold.GOLD_TABLES.items():
        assert_same_rows(read_table(spark, lake.gold(name)).collect(), gold.kpi.kpi_table(valid, keys, measures).collect(), abs_tol=0)


def test_a_merge_and_the_gold_refresh_write_only_the_delivered_days(spark, sf_small, lake, scratch_dir):
    source = delivery(spark, sf_small, "tpep_pickup_datetime BETWEEN '2024-01-09' AND '2024-01-11'", os.path.join(scratch_dir, "late"))
    days = {"2024-01-09", "2024-01-10", "2024-01-11"}
    before = {path: at for path, at in files(lake.root, days).items() if "/_" not in path}
    rows = {d: refresh.stored_silver_with_reason(spark, lake).where(F.col("pickup_date") == d).count() for d in days}
    merged = resends.upsert_silver(spark, source, lake)
    resends.refresh_daily_revenue(spark, lake, read_table(spark, f"{merged['stage']}/touched_days"))
    assert {path: at for path, at in files(lake.root, days).items() if "/_" not in path} == before
    assert sum(refresh.stored_silver_with_reason(spark, lake).where(F.col("pickup_date") == d).count() for d in days) > sum(rows.values())
    assert_same_rows(read_table(spark, lake.gold("daily_revenue")).collect(),
                     gold.daily_revenue(read_table(spark, lake.silver_valid)).collect(), abs_tol=0)


def test_a_merge_shuffles_stored_trips_once(spark):
    """Repeats of a key that doesn't arrive stay, NULL equals NULL in keys, and one exchange serves both the merge and the days."""
    start = dt.datetime(2024, 2, 14, 9)
    trip = {"vendor_id": 1, "pickup_ts": start, "dropoff_ts": start + dt.timedelta(minutes=30), "trip_distance": 5.0,
            "fare_amount": 20.0, "pickup_location_id": 7, "dropoff_location_id": 8, "rejection_reason": ""}
    rows = [(trip | {"trip_distance": 1.0}, False, False), (trip | {"trip_distance": 2.0}, False, False), (trip, True, True),
            *[(trip | {"vendor_id": 2}, False, False)] * 2,
            (trip | {"dropoff_location_id": None, "trip_distance": 3.0}, False, False),
            (trip | {"dropoff_location_id": None, "rejection_reason": "late"}, True, True),
            (trip | {"vendor_id": 3, "trip_distance": 4.0}, False, True), (trip | {"vendor_id": 3}, True, False)]
    schema = ("vendor_id int, pickup_ts timestamp, dropoff_ts timestamp, trip_distance double, fare_amount double, pickup_location_id int, "
              "dropoff_location_id int, rejection_reason string, _arrives boolean, _stays boolean")
    staged = trips.derive(spark.createDataFrame([(*row.values(), *flags) for row, *flags in rows], schema))
    valid = resends.merged(staged, F.col("rejection_reason") == "")
    assert sorted((r["vendor_id"], r["trip_distance"], r["avg_speed_mph"]) for r in valid.collect()) == [
        (1, 5.0, 10.0), (2, 5.0, 10.0), (2, 5.0, 10.0), (3, 4.0, 8.0)]
    assert [r["dropoff_location_id"] for r in resends.merged(staged, F.col("rejection_reason") != "").collect()] == [None]
    assert resends.merged(staged, F.lit(True))._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_a_month_needs_tables_stored_by_day(spark, sf_small, scratch_dir):
    with pytest.raises(ValueError, match="by day"):
        republish.republish_month(spark, f"{sf_small}/trip_resends.parquet", 2024, 2, refresh.Layout(scratch_dir))


def test_the_format_is_read_from_the_files_themselves(spark, scratch_dir):
    path = os.path.join(scratch_dir, "mixed")
    spark.range(3).write.orc(path)
    assert stored_format(spark, path) == "orc"
    spark.range(3).write.mode("append").parquet(path)
    assert stored_format(spark, path) == "unknown"


def test_trips_without_a_pickup_time_have_a_day_of_their_own(spark, sf_small, scratch_dir):
    source = os.path.join(scratch_dir, "raw")
    raw = spark.read.parquet(f"{sf_small}/trip_records.parquet").limit(50)
    raw.withColumn("tpep_pickup_datetime", F.when(F.col("VendorID") == 1, F.col("tpep_pickup_datetime"))).write.parquet(source)
    layout = refresh.Layout(os.path.join(scratch_dir, "lake"), by_day=True)
    refresh.bronze_stage(spark, source, layout, "one")
    missing = read_table(spark, layout.bronze, days=[None]).count()
    assert 0 < missing == read_table(spark, layout.bronze).where("tpep_pickup_datetime IS NULL").count()
    assert read_table(spark, layout.bronze, days=[dt.date(1999, 1, 1)]).count() == 0
    assert trips.to_silver(read_table(spark, layout.bronze)).count() == 50


def test_a_date_is_stored_in_one_file_however_its_trips_are_spread(spark, scratch_dir):
    source, path = f"{scratch_dir}/trip_records.parquet", f"{scratch_dir}/by_date"
    rows = [trip(tpep_pickup_datetime=T0 + dt.timedelta(days=k % 2), tpep_dropoff_datetime=T0 + dt.timedelta(days=k % 2, minutes=20 + k))
            for k in range(24)]
    columns = [c.split()[0] for c in RAW_SCHEMA.split(", ")]
    (spark.createDataFrame([tuple(row[c] for c in columns) for row in rows], RAW_SCHEMA)
     .drop("ingest_timestamp", "source_file").repartition(6).write.parquet(source))
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))  # one task per file
    try:
        layers.write_partitioned_valid(spark, source, path)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", open_cost)
    stored = read_table(spark, path)
    assert sorted(map(tuple, stored.groupBy("pickup_date").count().collect())) == [(dt.date(2024, 2, 14), 12), (dt.date(2024, 2, 15), 12)]
    assert [len(list(folder.glob("part-*"))) for folder in Path(path).glob("pickup_date=*")] == [1, 1]
