"""Streams over the live feed, whose files land one after another with a restart in between."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablegate.plans import coverage
from tablegate.plans.inputs import read
from tablegate.streaming import feed


@pytest.fixture(scope="module")
def landings(spark, sf_mid):
    """The feed cut into five parts in order of receipt."""
    reports = read(spark, sf_mid, "trip_feed")
    cuts = reports.select(F.unix_micros(F.col("received_at").cast("timestamp")).alias("at")).approxQuantile("at", [0.2, 0.4, 0.6, 0.8], 0.001)
    part = sum((F.unix_micros(F.col("received_at").cast("timestamp")) > F.lit(int(cut))).cast("int") for cut in cuts)
    return [reports.where(part == k).coalesce(1) for k in range(5)]


def replay(landings, folder: str, run) -> None:
    """Land one part at a time; each is taken by a new start of the stream."""
    for k, part in enumerate(landings):
        part.write.mode("append").parquet(os.path.join(folder, f"day{k}"))
        run(f"{folder}/*")


def test_repeats_within_the_delay_go_and_all_else_stays(spark, sf_mid, landings, scratch_dir):
    path, checkpoint = (os.path.join(scratch_dir, name) for name in ("reports", "checkpoint"))
    replay(landings, os.path.join(scratch_dir, "landing"),
           lambda folder: feed.drop_repeats(feed.feed_stream(spark, folder, "*.parquet", 1), path, checkpoint))
    left, reports = spark.read.parquet(path), read(spark, sf_mid, "trip_feed")
    assert left.columns == reports.columns and left.exceptAll(reports).isEmpty()
    times = collections.defaultdict(list)
    for trip, revision, at in left.select("trip_id", "revision", "received_at").collect():
        times[trip, revision].append(at)
    assert len(times) == reports.select("trip_id", "revision").distinct().count()
    assert all(b - a > dt.timedelta(days=2) for own in times.values() for a, b in zip(sorted(own), sorted(own)[1:]))


def test_forgotten_reports_leave_the_state(spark, scratch_dir):
    start = dt.datetime(2024, 3, 1)
    landing, path, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "reports", "checkpoint"))
    held = []
    for day in range(0, 24, 3):
        rows = [(trip, 0, start + dt.timedelta(days=day, minutes=trip)) for trip in range(100)]
        spark.createDataFrame(rows, "trip_id long, revision int, received_at timestamp_ntz").coalesce(1).write.parquet(f"{landing}/{day}")
        query = feed.drop_repeats(feed.feed_stream(spark, f"{landing}/*", "*.parquet"), path, checkpoint, trigger={"processingTime": "0 seconds"})
        query.processAllAvailable()
        held.append(max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators))
        query.stop()
    assert spark.read.parquet(path).count() >= 300 and max(held[4:]) <= 200


def test_streamed_coverage_equals_the_batch_form(spark, sf_mid, landings, scratch_dir):
    path, checkpoint = (os.path.join(scratch_dir, name) for name in ("stretches", "checkpoint"))
    late_first = [landings[k] for k in (3, 0, 4, 2, 1)]
    replay(late_first, os.path.join(scratch_dir, "landing"),
           lambda folder: feed.maintain_coverage(feed.feed_stream(spark, folder, "*.parquet"), path, checkpoint))
    assert (spark.read.parquet(path).orderBy("vendor_id", "active_from").collect()
            == coverage.vendor_coverage_gaps(spark, sf_mid).collect())


def test_one_alarm_per_episode_also_across_restarts(spark, sf_mid, landings, scratch_dir):
    path, checkpoint = (os.path.join(scratch_dir, name) for name in ("alarms", "checkpoint"))
    replay(landings, os.path.join(scratch_dir, "landing"),
           lambda folder: feed.maintain_alarms(feed.feed_stream(spark, folder, "*.parquet"), path, checkpoint))
    found = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert found == sorted(map(tuple, feed.stream_quality_alarms(spark, sf_mid).collect()))

    fails = {"Positive value check for fare_amount": lambda r: r["fare_amount"] is not None and r["fare_amount"] <= 0,
             "Non-null check for passenger_count": lambda r: r["passenger_count"] is None,
             "Range check for passenger_count (1 to 6)": lambda r: r["passenger_count"] is not None and not 1 <= r["passenger_count"] <= 6}
    hour = dt.timedelta(hours=1)
    hours = collections.defaultdict(list)
    for row in read(spark, sf_mid, "trip_feed").select("received_at", "fare_amount", "passenger_count").collect():
        hours[row["received_at"].replace(minute=0, second=0, microsecond=0)].append(row)
    want = []
    for name, failed in fails.items():
        counts = {at: (sum(map(failed, rows)), len(rows)) for at, rows in hours.items()}
        bad = {at for at, (n, total) in counts.items() if 20 * n > total}
        for first in (at for at in bad if at - hour not in bad):
            run = [first]
            while run[-1] + hour in bad:
                run.append(run[-1] + hour)
            if len(run) >= 3:
                want.append((name, first, first + 3 * hour, run[-1] + hour, *(sum(counts[at][k] for at in run) for k in (0, 1))))
    assert sorted(want) == [r for r in found if r[0] in fails] and len(want) > 3
