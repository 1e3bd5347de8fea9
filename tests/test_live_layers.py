"""Layers kept current from the live feed, figures as they were known, and compaction of streamed tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tablegate.plans import feed
from tablegate.plans.inputs import read
from tablegate.plans.refresh import Layout
from tablegate.sources import compaction
from tablegate.sources.compaction import DataFile
from tablegate.sources.tables import DAY, read_table, write_by_day, write_text
from tablegate.streaming import live
from tests.oracle import assert_same_rows, duck


def test_neither_batches_nor_their_order_nor_a_stop_change_the_layers(spark, sf_small, scratch_dir, monkeypatch):
    layout, landing = Layout(f"{scratch_dir}/lake", by_day=True), f"{scratch_dir}/landing"
    reports = read(spark, sf_small, "trip_feed")
    parts = [reports.where(F.pmod(F.xxhash64("trip_id", "revision", "received_at"), F.lit(3)) == k) for k in (2, 0, 1)]

    def refresh_stops(*_):
        raise RuntimeError("stopped before gold was written")

    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{landing}/{k}")
        if k == 1:
            with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped before gold"):
                broken.setattr(live, "refresh_gold_days", refresh_stops)
                live.keep_layers_current(spark, f"{landing}/*", "*.parquet", layout)
        live.keep_layers_current(spark, f"{landing}/*", "*.parquet", layout)

    found = live.stored_days(spark, layout).collect()
    assert_same_rows(found, duck(sf_small, live.LIVE_FEED_REFRESH_SQL), ordered=True, abs_tol=1e-9)
    assert sum(r["valid_trips"] + r["rejected_trips"] for r in found) == reports.select("trip_id").distinct().count()
    assert read_table(spark, layout.bronze).count() == reports.count()


def test_a_correction_moves_a_trip_to_another_day_and_table(spark, sf_small, scratch_dir):
    layout, landing = Layout(f"{scratch_dir}/lake", by_day=True), f"{scratch_dir}/landing"
    trip = read(spark, sf_small, "trip_feed").where("fare_amount > 5 AND total_amount > 5 AND trip_distance BETWEEN 1 AND 5 AND passenger_count = 1").limit(1)
    first = trip.withColumns({"revision": F.lit(0), "tpep_pickup_datetime": F.expr("timestamp_ntz'2024-03-05 10:00:00'"),
                              "tpep_dropoff_datetime": F.expr("timestamp_ntz'2024-03-05 10:20:00'")})
    moved = first.withColumns({"revision": F.lit(1), "fare_amount": F.lit(-1.0), "tpep_pickup_datetime": F.expr("timestamp_ntz'2024-03-04 23:50:00'"),
                               "tpep_dropoff_datetime": F.expr("timestamp_ntz'2024-03-05 00:10:00'")})
    seen = []
    for k, report in enumerate((first, moved, first)):
        report.coalesce(1).write.parquet(f"{landing}/{k}")
        live.keep_layers_current(spark, f"{landing}/*", "*.parquet", layout)
        seen.append([(str(day), valid, rejected) for day, valid, rejected, _ in live.stored_days(spark, layout).collect()])
    assert seen == [[("2024-03-05", 1, 0)], [("2024-03-04", 0, 1)], [("2024-03-04", 0, 1)]]


def test_figures_as_known_equal_a_look_at_each_day(spark, sf_small):
    known = feed.revenue_as_known(spark, sf_small).collect()
    assert_same_rows(known, duck(sf_small, feed.REVENUE_AS_KNOWN_SQL), ordered=True, abs_tol=1e-9)
    last = [(r["pickup_date"], r["trip_count"], r["total_revenue"]) for r in known if r["as_of_date"] == known[-1]["as_of_date"]]
    assert last == [(day, valid, revenue) for day, valid, _, revenue in duck(sf_small, live.LIVE_FEED_REFRESH_SQL) if valid]


# --------------------------------------------------------------------------- compaction

@pytest.fixture()
def streamed(spark, scratch_dir):
    """A table of three days, the first two filled in four batches; rows repeat."""
    path = f"{scratch_dir}/table"
    for batch in range(4):
        rows = spark.range(60).select((F.col("id") % 7).alias("value"), F.expr("date_add(date'2024-01-01', CAST(id % 2 AS INT))").alias("day"))
        write_by_day(rows, path, F.col("day"), mode="append")
    write_by_day(rows.withColumn("day", F.lit("2024-01-03").cast("date")), path, F.col("day"), mode="append")
    return path


def content(df) -> list:
    return sorted(map(tuple, df.collect()))


def test_compaction_keeps_all_rows_and_leaves_one_file_a_day(spark, streamed):
    before, files = content(compaction.read_live(spark, streamed)), compaction.live_files(spark, streamed)
    assert len(before) == 300 and len(files) == 9
    assert compaction.compact(spark, streamed) == 8
    after = compaction.live_files(spark, streamed)
    assert sorted(f.day for f in after) == [f"{DAY}=2024-01-0{k}" for k in (1, 2, 3)]
    assert [f for f in after if f.day.endswith("3")] == [f for f in files if f.day.endswith("3")]
    assert content(compaction.read_live(spark, streamed)) == before
    assert compaction.compact(spark, streamed) == 0 and compaction.live_files(spark, streamed) == after
    write_by_day(spark.sql("SELECT 99L AS value, date'2024-01-01' AS day"), streamed, F.col("day"), mode="append")
    assert len(content(compaction.read_live(spark, streamed))) == 301
    assert compaction.compact(spark, streamed) == 2
    assert len(compaction.live_files(spark, streamed)) == 3 and len(content(compaction.read_live(spark, streamed))) == 301


def test_a_stop_before_or_within_the_record_changes_nothing(spark, streamed, monkeypatch):
    before = content(compaction.read_live(spark, streamed))
    for written in (0, 40):
        def stop(session, path, text):
            if written:
                write_text(session, path, text[:written])
            raise RuntimeError("stopped")
        with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped"):
            broken.setattr(compaction, "write_text", stop)
            compaction.compact(spark, streamed)
        assert content(compaction.read_live(spark, streamed)) == before and len(compaction.live_files(spark, streamed)) == 9
    assert compaction.compact(spark, streamed) == 8 and content(compaction.read_live(spark, streamed)) == before


def test_no_two_files_of_a_day_stay_below_the_target_together():
    for seed in range(200):
        own = random.Random(seed)
        files = [DataFile(str(k), str(k % 2), own.choice((1, 5, 40, 60, 99, 100, 130))) for k in range(own.randrange(12))]
        groups = compaction.mergeable(files, 100)
        merged = [f for group in groups for f in group]
        assert len({f.path for f in merged}) == len(merged) and all(len({f.day for f in group}) == 1 for group in groups)
        left = [(f.day, f.size) for f in files if f not in merged] + [(g[0].day, sum(f.size for f in g)) for g in groups]
        for day in "01":
            sizes = sorted(size for d, size in left if d == day)
            assert len(sizes) < 2 or (sum(sizes) > 100 and sizes[0] + sizes[1] >= 100)


def test_streamed_silver_is_compacted(spark, sf_small):
    found = feed.compact_streamed_silver(spark, sf_small).collect()
    assert all(r["files_after"] == 1 <= r["files_before"] for r in found) and any(r["files_before"] > 5 for r in found)
    reports = feed.trips.valid(feed.trips.to_silver(read(spark, sf_small, "trip_feed"), lineage=False))
    assert [(r["pickup_date"], r["row_count"]) for r in found] == content(reports.groupBy("pickup_date").count())


def test_a_busy_day_is_appended_by_several_tasks(spark, sf_small, scratch_dir):
    # Made-up reports: 1,000 of one day, received on that day.
    trip = feed.trips.valid(read(spark, sf_small, "trip_feed").transform(
        lambda r: feed.trips.to_silver(r, lineage=False, keep=("trip_id", "revision")))).select("trip_id", "revision").limit(1)
    reports = (read(spark, sf_small, "trip_feed").join(trip, ["trip_id", "revision"]).limit(1).crossJoin(spark.range(1000))
               .withColumn("tpep_pickup_datetime", F.expr("timestamp_ntz'2024-03-05 08:00:00' + make_dt_interval(0, 0, 0, id)"))
               .withColumn("tpep_dropoff_datetime", F.expr("tpep_pickup_datetime + INTERVAL 10 MINUTES"))
               .withColumn("received_at", F.lit("2024-03-05 12:00:00").cast(read(spark, sf_small, "trip_feed").schema["received_at"].dataType))
               .drop("id").localCheckpoint())
    path = os.path.join(scratch_dir, "trips")
    feed.append_as_received(spark, reports, path, rows_per_task=250)
    sizes = [r["count"] for r in read_table(spark, path).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 500
    expected = feed.trips.valid(feed.trips.to_silver(reports, lineage=False))
    assert sum(sizes) == expected.count() and read_table(spark, path).exceptAll(expected).isEmpty()


def test_an_empty_feed_leaves_empty_tables(spark, sf_small, scratch_dir):
    read(spark, sf_small, "trip_feed").limit(0).write.parquet(os.path.join(scratch_dir, "trip_feed.parquet"))
    for job in (live.live_feed_refresh, feed.revenue_as_known, feed.compact_streamed_silver):
        assert job(spark, scratch_dir).collect() == []
