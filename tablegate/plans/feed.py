"""Live trip reports: which version of each trip held at which time, and what was known when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.columns import round_half_up
from tablegate.plans import trips
from tablegate.plans.inputs import read
from tablegate.sources.compaction import compact, read_live
from tablegate.sources.tables import read_table, write_by_day, write_table
from tablegate.sources.workspace import run_folder

TRIP_FEED = "trip_feed"
_REPORT = ["trip_id", "revision", "received_at"]


def versions(reports: DataFrame) -> DataFrame:
    """Each trip's versions with the time they held: valid_from, valid_to (NULL for the current one) and is_current.

    A report counts from when it is first received, and only if no report
    of the same or a higher revision came before. Repeats collapse before
    the shuffle, so a trip reported very often is no heavier than others.
    """
    rest = [c for c in reports.columns if c not in _REPORT]
    first = (reports.groupBy("trip_id", "revision").agg(F.min(F.struct("received_at", *rest)).alias("report"))
             .select("trip_id", "revision", "report.*"))
    trip = Window.partitionBy("trip_id").orderBy("received_at", F.desc("revision"))
    highest = F.max("revision").over(trip.rowsBetween(Window.unboundedPreceding, -1))
    held = (first.withColumn("_before", highest).where(F.col("_before").isNull() | (F.col("revision") > F.col("_before")))
            .withColumn("valid_to", F.lead("received_at").over(trip)))
    return held.select("trip_id", "revision", F.col("received_at").alias("valid_from"), "valid_to",
                       F.col("valid_to").isNull().alias("is_current"), *rest)


def trip_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history of all versions of the trips in the live feed."""
    path = f"{run_folder(spark, 'trip_version_history')}/versions"
    write_table(versions(read(spark, folder, TRIP_FEED)), path)
    return read_table(spark, path)


# The same history in SQL, without the trips' own columns.
TRIP_VERSIONS_SQL = """
WITH held AS (
  SELECT DISTINCT trip_id, revision, received_at FROM trip_feed f
  WHERE NOT EXISTS (SELECT 1 FROM trip_feed e WHERE e.trip_id = f.trip_id
                    AND ((e.received_at < f.received_at AND e.revision >= f.revision)
                         OR (e.received_at = f.received_at AND e.revision > f.revision)))
)
SELECT trip_id, revision, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY trip_id ORDER BY received_at) AS valid_to,
       lead(received_at) OVER (PARTITION BY trip_id ORDER BY received_at) IS NULL AS is_current
FROM held
"""


# --------------------------------------------------------------------------- figures as they were known

def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup day as known at the end of each day on which the feed ran.

    A version of a trip counts at the end of the days from its receipt up to
    the receipt of the next one. Versions are summed up by pickup day and by
    those two days first, so what is spread over the calendar are sums, not trips.
    """
    reports = read(spark, folder, TRIP_FEED)
    held = versions(reports).withColumns({"since": F.to_date("valid_from"), "until": F.to_date("valid_to")})
    spans = (trips.valid(trips.to_silver(held, lineage=False, keep=("since", "until"))).groupBy("pickup_date", "since", "until")
             .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")))
    last = reports.agg(F.max(F.to_date("received_at")).alias("last"))  # one row
    until = F.coalesce(F.date_sub("until", 1), "last")
    known = spans.crossJoin(last).where(F.col("since") <= until).withColumn("as_of_date", F.explode(F.sequence("since", until)))
    return (known.groupBy("as_of_date", "pickup_date")
            .agg(F.sum("trips").alias("trip_count"), round_half_up(F.sum("revenue")).alias("total_revenue"))
            .orderBy("as_of_date", "pickup_date"))


# The order in which a trip's reports count: the first one is current.
CURRENT_FIRST_SQL = """revision DESC, received_at, VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST,
  tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, RatecodeID NULLS FIRST,
  store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST, payment_type NULLS FIRST,
  fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
  improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, congestion_surcharge NULLS FIRST, Airport_fee NULLS FIRST"""

REVENUE_AS_KNOWN_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(received_at) AS DATE), CAST(max(received_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS as_of_date
  FROM trip_feed
), known AS (
  SELECT * FROM days JOIN trip_feed ON CAST(received_at AS DATE) <= as_of_date
  QUALIFY row_number() OVER (PARTITION BY as_of_date, trip_id ORDER BY {CURRENT_FIRST_SQL}) = 1
), {trips.silver_sql("known", keep="as_of_date")}
SELECT as_of_date, pickup_date, CAST(count(*) AS BIGINT) AS trip_count, {trips.round_sql("sum(total_amount)")} AS total_revenue
FROM valid GROUP BY 1, 2 ORDER BY 1, 2
"""


# --------------------------------------------------------------------------- small files

#: Reports of one day of receipt that one task writes, about.
ROWS_PER_TASK = 100_000


def append_as_received(spark: SparkSession, reports: DataFrame, path: str, rows_per_task: int = ROWS_PER_TASK) -> None:
    """Append the valid trips among the reports to a table stored by pickup day, one batch per day of receipt.

    Most trips are reported on their own day, so brought together by day they
    would nearly all be written by one task. Large batches are cut by pickup
    time instead, into parts of like size.
    """
    received = reports.groupBy(F.to_date("received_at")).count()
    for day, rows in sorted(received.collect()):  # one row for each day of the calendar
        batch = reports.where((F.col("received_at") >= F.lit(day)) & (F.col("received_at") < F.lit(day + dt.timedelta(days=1))))
        valid, tasks = trips.valid(trips.to_silver(batch, lineage=False)), -(-rows // rows_per_task)
        if tasks > 1:
            valid = valid.repartitionByRange(tasks, "pickup_date", "pickup_ts", "dropoff_ts")
        write_by_day(valid, path, F.col("pickup_date"), mode="append", gathered=tasks > 1)


def compact_streamed_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver filled batch by batch, then compacted: rows per pickup day and its files before and after."""
    path = f"{run_folder(spark, 'compact_streamed_silver')}/trips_clean"
    reports = read(spark, folder, TRIP_FEED)
    schema = trips.to_silver(reports, lineage=False).schema
    append_as_received(spark, reports, path)

    def stored(when: str) -> DataFrame:
        files = read_live(spark, path, schema).select("pickup_date", F.input_file_name().alias("file")).groupBy("pickup_date", "file").count()
        return files.groupBy("pickup_date").agg(F.sum("count").alias("row_count"), F.count("*").alias(when))

    before = stored("files_before")
    compact(spark, path)
    return stored("files_after").join(before.drop("row_count"), "pickup_date").select(
        "pickup_date", "row_count", "files_before", "files_after").orderBy("pickup_date")
