"""Stretches of time in which a vendor reports trips, and the silence between them.

Reports are first counted in cells of time shorter than the silence that ends a
stretch. All reports of a cell then lie in one stretch, so stretches follow from
each cell's first and last report alone: a vendor's millions of reports shrink
to a few rows per day before they are put in order. Cells also add up, so the
same steps serve a stream, and a late report can close a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.columns import clock_micros, clock_time
from tablegate.plans.inputs import read

SILENT_MINUTES = 60
CELL_MINUTES = 30


def pickup_cells(reports: DataFrame) -> DataFrame:
    """vendor_id, cell, first and last pickup (microseconds of clock time) and reports, for each cell that has any."""
    return (reports.select(F.col("VendorID").cast("int").alias("vendor_id"), clock_micros("tpep_pickup_datetime").alias("at"))
            .groupBy("vendor_id", F.floor(F.col("at") / (CELL_MINUTES * 60_000_000)).alias("cell"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("reports")))


def stretches(cells: DataFrame) -> DataFrame:
    """vendor_id, active_from, active_to, report_count and silent_minutes to the vendor's next stretch (NULL for the last)."""
    ordered = Window.partitionBy("vendor_id").orderBy("cell")
    silent = F.col("first") - F.lag("last").over(ordered) >= SILENT_MINUTES * 60_000_000
    numbered = (cells.withColumn("begins", F.coalesce(silent, F.lit(True)).cast("long"))
                .withColumn("stretch", F.sum("begins").over(ordered)))
    found = numbered.groupBy("vendor_id", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("reports").alias("report_count"))
    after = F.lead("first").over(Window.partitionBy("vendor_id").orderBy("stretch"))
    return found.select("vendor_id", clock_time(F.col("first")).alias("active_from"), clock_time(F.col("last")).alias("active_to"), "report_count",
                        ((after - F.col("last")) / 60_000_000).alias("silent_minutes")).orderBy("vendor_id", "active_from")


def vendor_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of the live feed in which each vendor reported trips without an hour's silence."""
    return stretches(pickup_cells(read(spark, folder, "trip_feed")))


VENDOR_COVERAGE_GAPS_SQL = """
WITH steps AS (
  SELECT VendorID, tpep_pickup_datetime AS picked_up,
         tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime) < INTERVAL 60 MINUTE AS follows
  FROM trip_feed
), numbered AS (
  SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY VendorID ORDER BY picked_up ROWS UNBOUNDED PRECEDING) AS stretch
  FROM steps
), stretches AS (
  SELECT VendorID AS vendor_id, min(picked_up) AS active_from, max(picked_up) AS active_to, CAST(count(*) AS BIGINT) AS report_count
  FROM numbered GROUP BY VendorID, stretch
)
SELECT *, epoch_us(lead(active_from) OVER (PARTITION BY vendor_id ORDER BY active_from) - active_to) / 60e6 AS silent_minutes
FROM stretches ORDER BY vendor_id, active_from
"""
