"""All layers kept current from the live feed, in which trips are reported again and corrected.

Bronze keeps every report. Silver holds each trip once, as its current report
says, and gold sums up silver. A correction may change a trip's pickup day or
make a valid trip invalid, so a batch first finds the stored days of its trips;
those days and the batch's own are merged and written, and no others.

Which report of a trip is current depends on the reports alone, not on the
batches or the order in which they come. Silver therefore keeps the current
report beside each trip, to compare later ones with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.plans import trips
from tablegate.plans.feed import CURRENT_FIRST_SQL, TRIP_FEED
from tablegate.plans.refresh import Layout
from tablegate.plans.republish import refresh_gold_days
from tablegate.plans.resends import pickup_days
from tablegate.sources.tables import DAY, among, path_exists, read_table
from tablegate.sources.workspace import run_folder
from tablegate.streaming.files import append_files, file_stream, for_each_batch, landed_schema
from tablegate.streaming.trips import replace_once


def ranked_reports(reports: DataFrame) -> DataFrame:
    """trip_id and ``report``, of which a trip's smallest is its current one.

    That is the report with the highest revision, among equals the one
    received first, then the smallest by the other columns, NULL first.
    """
    rest = [c for c in reports.columns if c not in ("trip_id", "revision", "received_at")]
    return reports.select("trip_id", F.struct((-F.col("revision").cast("bigint")).alias("age"), "received_at", *rest).alias("report"))


def merge_reports(spark: SparkSession, layout: Layout, batch: DataFrame) -> tuple[DataFrame, list]:
    """Tagged silver rows of all days that the batch touches, with the batch merged in, and those days."""
    def current(reports: DataFrame) -> DataFrame:
        return reports.groupBy("trip_id").agg(F.min("report").alias("report"))

    def silver(reports: DataFrame) -> DataFrame:
        rows = reports.select("trip_id", "report", "report.*")
        return trips.tagged(trips.to_silver(rows, keep=("trip_id", "report")))

    new = current(ranked_reports(batch))
    schema = new.schema.add(DAY, "date")
    stored = [spark.read.format(layout.fmt).schema(schema).load(path)
              for path in (layout.silver_valid, layout.silver_rejected) if path_exists(spark, path)]
    days = set(pickup_days(silver(new)))
    for table in stored:
        held = table.select("trip_id", DAY).join(new.select("trip_id"), "trip_id", "left_semi")
        days |= {row[0] for row in held.select(DAY).distinct().collect()}  # at most one row for each day of the calendar
    for table in stored:
        new = new.unionByName(table.filter(among(F.col(DAY), list(days))).drop(DAY))
    return silver(current(new)), sorted(days, key=str)


def keep_layers_current(spark: SparkSession, landing: str, glob: str, layout: Layout,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> None:
    """Append landed reports to bronze, then merge what is new there into silver and gold, batch by batch.

    Both steps go on where they stopped. A batch that stopped while silver or
    gold was written is finished from its staged result.
    """
    landed = file_stream(spark, landing, landed_schema(spark, landing, glob), glob, max_files_per_trigger)
    append_files(landed, layout.bronze, layout.work("live/bronze"), "live_bronze", trigger=trigger)
    bronze = file_stream(spark, layout.bronze, landed.schema, max_files_per_trigger=max_files_per_trigger, lineage=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = replace_once(spark, layout, layout.work("live"), batch_id, lambda: merge_reports(spark, layout, batch))
        if days:
            refresh_gold_days(read_table(spark, layout.silver_valid, layout.fmt, days=days), layout, days)

    for_each_batch(bronze, merge, layout.work("live/silver"), "live_silver", trigger=trigger)


def stored_days(spark: SparkSession, layout: Layout) -> DataFrame:
    """Valid and rejected trips per pickup day in silver, and the day's revenue in gold (NULL without a valid trip)."""
    def rows(path: str, schema: str, valid: int, rejected: int) -> DataFrame:
        table = read_table(spark, path, layout.fmt, schema=schema) if path_exists(spark, path) else spark.createDataFrame([], schema)
        return table.select("*", F.lit(valid).alias("valid"), F.lit(rejected).alias("rejected"))

    parts = rows(layout.gold("daily_revenue"), "pickup_date date, total_revenue double", 0, 0)
    for path, flags in ((layout.silver_valid, (1, 0)), (layout.silver_rejected, (0, 1))):
        parts = parts.unionByName(rows(path, "pickup_date date", *flags), allowMissingColumns=True)
    return (parts.groupBy("pickup_date").agg(F.sum("valid").alias("valid_trips"), F.sum("rejected").alias("rejected_trips"),
                                             F.max("total_revenue").alias("total_revenue")).orderBy("pickup_date"))


def live_feed_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and gold from the live feed; trips and revenue per stored pickup day."""
    layout = Layout(run_folder(spark, "live_feed_refresh"), by_day=True)
    keep_layers_current(spark, folder, f"{TRIP_FEED}.parquet", layout)
    return stored_days(spark, layout)


LIVE_FEED_REFRESH_SQL = f"""
WITH latest AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {CURRENT_FIRST_SQL}) = 1
), {trips.silver_sql("latest")}
SELECT pickup_date, CAST(count(*) FILTER (NOT rejected) AS BIGINT) AS valid_trips,
       CAST(count(*) FILTER (rejected) AS BIGINT) AS rejected_trips,
       {trips.round_sql("sum(total_amount) FILTER (NOT rejected)")} AS total_revenue
FROM silver GROUP BY 1 ORDER BY 1
"""
