"""Streams over the live feed of trip reports: repeats dropped, silence and bad data noticed.

* dedup within a delay: a report delivered again within two days is dropped,
  and forgotten once the delay has passed, so memory stays bounded.
* coverage: reports counted in cells of time, from which the stretches of each
  vendor's reporting follow; late reports close gaps.
* quality alarms: each check counted per hour; an alarm for each run of bad
  hours that is long enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.columns import clock_micros, clock_time
from tablegate.operators import quality
from tablegate.plans import coverage, trips
from tablegate.sources.tables import write_table
from tablegate.sources.workspace import run_folder
from tablegate.streaming.files import append_files, file_stream, for_each_batch, landed_schema

TRIP_FEED = "trip_feed"
REPEAT_DELAY = "2 days"

BAD_PERCENT = 5
ALARM_HOURS = 3
HOUR = 3_600_000_000


def feed_stream(spark: SparkSession, landing: str, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files as a stream, in the order in which they land."""
    return file_stream(spark, landing, landed_schema(spark, landing, glob), glob, max_files_per_trigger, lineage=False)


# --------------------------------------------------------------------------- repeats

def drop_repeats(reports: DataFrame, path: str, checkpoint: str, delay: str = REPEAT_DELAY, trigger: dict | None = None):
    """Append one of the reports with equal ``trip_id`` and ``revision`` that are received within ``delay`` of each other.

    The watermark is the latest receipt minus the delay. A pair of ids is
    forgotten once the watermark has passed its first receipt by the delay.
    Reports must come in order of receipt, or late by no more than the delay;
    later ones are dropped.
    """
    columns = reports.columns
    timed = reports.withColumn("_received", F.col("received_at").cast("timestamp")).withWatermark("_received", delay)
    return append_files(timed.dropDuplicatesWithinWatermark(["trip_id", "revision"]).select(*columns), path, checkpoint,
                        "feed_without_repeats", trigger=trigger)


def stream_dedup_within_delay(spark: SparkSession, folder: str) -> DataFrame:
    """The live feed without the reports that were delivered again within two days."""
    root = run_folder(spark, "stream_dedup_within_delay")
    drop_repeats(feed_stream(spark, folder, f"{TRIP_FEED}.parquet"), f"{root}/reports", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/reports")


# --------------------------------------------------------------------------- coverage

def maintain_coverage(reports: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep the table of vendors' stretches up to date.

    The state is one small row per vendor and half hour; after each batch the
    stretches are derived from it anew and rewritten, so a replayed batch
    writes the same rows.
    """
    return for_each_batch(coverage.pickup_cells(reports), lambda cells, _: write_table(coverage.stretches(cells), path),
                          checkpoint, "vendor_coverage", mode="complete", trigger=trigger)


# --------------------------------------------------------------------------- alarms

def hourly_checks(reports: DataFrame) -> DataFrame:
    """hour (clock hours of receipt since 1970) and the counters of the silver checks over all its reports, valid or not."""
    silver = trips.to_silver(reports.withColumn("ingest_timestamp", F.col("received_at")).withColumn("source_file", F.lit("")))
    return silver.groupBy(F.floor(clock_micros("ingest_timestamp") / HOUR).alias("hour")).agg(
        *quality.check_counters(trips.SILVER_CHECKS))


def bad_episodes(hours: DataFrame) -> DataFrame:
    """Runs of consecutive bad hours of each check that are long enough for an alarm.

    An hour is bad for a check if over BAD_PERCENT of its reports fail it; an
    hour without reports is not bad. The alarm is due at the end of the
    ALARM_HOURS-th hour.
    """
    results = hours.select("hour", F.inline(quality.results_array(trips.SILVER_CHECKS)))
    bad = results.where(F.col("failed_count") * 100 > F.col("total_count") * BAD_PERCENT)
    runs = bad.withColumn("run", F.col("hour") - F.row_number().over(Window.partitionBy("check_name").orderBy("hour")))

    return (runs.groupBy("check_name", "run").agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.count("*").alias("hours"),
                                                  F.sum("failed_count").alias("failed_count"), F.sum("total_count").alias("total_count"))
            .where(F.col("hours") >= ALARM_HOURS)
            .select("check_name", clock_time(F.col("first") * HOUR).alias("bad_from"),
                    clock_time((F.col("first") + ALARM_HOURS) * HOUR).alias("alarm_at"),
                    clock_time((F.col("last") + 1) * HOUR).alias("bad_until"), "failed_count", "total_count"))


def maintain_alarms(reports: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep the table of quality alarms up to date; an episode that goes on changes its row and adds none.

    The state holds the checks' counters for each hour with reports.
    """
    return for_each_batch(hourly_checks(reports), lambda hours, _: write_table(bad_episodes(hours), path),
                          checkpoint, "quality_alarms", mode="complete", trigger=trigger)


def stream_quality_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """One alarm for each time that a quality check of the live feed stays bad for three hours or more."""
    root = run_folder(spark, "stream_quality_alarms")
    maintain_alarms(feed_stream(spark, folder, f"{TRIP_FEED}.parquet"), f"{root}/alarms", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/alarms").orderBy("bad_from", "check_name")
