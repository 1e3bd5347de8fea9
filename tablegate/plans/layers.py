"""Jobs that store the layers, as callables over a folder of raw tables.

Each job writes under a fresh run folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and returns what it stored,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.plans import gold, refresh, trips
from tablegate.plans.inputs import TRIP_RECORDS, table_path
from tablegate.plans.refresh import Layout
from tablegate.sources.files import read_with_lineage
from tablegate.sources.tables import read_table, write_table
from tablegate.sources.workspace import run_folder


def new_layout(spark: SparkSession, job: str, **options) -> Layout:
    """A layout under a fresh run folder of ``job`` in the shared folder."""
    return Layout(run_folder(spark, job), **options)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips plus lineage replace the bronze table; returns the stored rows."""
    layout = new_layout(spark, "bronze_ingest")
    refresh.bronze_stage(spark, table_path(folder, TRIP_RECORDS), layout, "bronze_ingest")
    return read_table(spark, layout.bronze, layout.fmt)


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips conformed, tagged and split; returns both stored tables with reasons."""
    layout = new_layout(spark, "silver_transform")
    refresh.bronze_stage(spark, table_path(folder, TRIP_RECORDS), layout, "silver_transform")
    refresh.silver_stage(spark, layout, "silver_transform")
    return refresh.stored_silver_with_reason(spark, layout)


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze and silver, then the stored JSON quality report, read back."""
    layout = new_layout(spark, "silver_quality_report")
    source = table_path(folder, TRIP_RECORDS)
    refresh.bronze_stage(spark, source, layout, "report")
    refresh.silver_stage(spark, layout, "report")
    refresh.quality_stage(spark, layout, "report")
    return read_table(spark, layout.report, "json", schema=refresh.REPORT_SCHEMA)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and the quality report, of which the summary is printed and returned."""
    summary = silver_quality_report(spark, folder).select("summary.*")
    for line in summary.toJSON().collect():  # one row
        print(line)
    return summary


def quality_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """The report's check results stored as a table beside the JSON report."""
    layout = new_layout(spark, "quality_results_table")
    source = table_path(folder, TRIP_RECORDS)
    refresh.bronze_stage(spark, source, layout, "results")
    refresh.silver_stage(spark, layout, "results")
    refresh.quality_stage(spark, layout, "results", results_table=True)
    return read_table(spark, layout.quality_table, layout.fmt)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """All layers through gold; returns rows stored per gold table."""
    layout = new_layout(spark, "gold_build")
    counts = refresh.full_refresh(spark, table_path(folder, TRIP_RECORDS), layout)
    names = set(gold.GOLD_TABLES)
    return refresh.refresh_counts_frame(spark, [c for c in counts if c[0] in names])


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver, quality and gold in order; rows stored per output."""
    layout = new_layout(spark, "full_refresh")
    return refresh.refresh_counts_frame(spark, refresh.full_refresh(spark, table_path(folder, TRIP_RECORDS), layout))


def quality_gate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh that builds gold only when the silver report passes."""
    layout = new_layout(spark, "quality_gate_refresh")
    gold_built = True
    try:
        refresh.full_refresh(spark, table_path(folder, TRIP_RECORDS), layout, fail_on_quality=True)
    except refresh.QualityGateError:
        gold_built = False
    summary = read_table(spark, layout.report, "json", schema=refresh.REPORT_SCHEMA)
    return summary.select(F.col("summary.quality_status").alias("quality_status"),
                          F.col("summary.failed_checks").alias("failed_checks"),
                          F.lit(gold_built).alias("gold_built"))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of raw, bronze, silver valid and silver rejected, counted while writing."""
    layout = new_layout(spark, "layer_row_counts")
    source = table_path(folder, TRIP_RECORDS)
    bronze = refresh.bronze_stage(spark, source, layout, "counts")
    silver = refresh.silver_stage(spark, layout, "counts")
    rows = [("raw", bronze["bronze"]), ("bronze", bronze["bronze"]),
            ("silver_valid", silver["silver_valid"]), ("silver_rejected", silver["silver_rejected"])]
    return spark.createDataFrame(rows, "layer string, row_count bigint")


def kpi_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten rows of each stored KPI table in key order."""
    layout = new_layout(spark, "kpi_preview")
    refresh.full_refresh(spark, table_path(folder, TRIP_RECORDS), layout)
    frames = []
    for name, (keys, _) in gold.GOLD_TABLES.items():
        # The numbering window sees at most the 10 rows kept by the limit.
        top = read_table(spark, layout.gold(name), layout.fmt).orderBy(*keys).limit(10)
        hour = F.col("pickup_hour") if "pickup_hour" in keys else F.lit(None).cast("int")
        frames.append(top.select(
            F.lit(name).alias("table_name"),
            F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"),
            "pickup_date", hour.alias("pickup_hour"), "trip_count", "total_revenue"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def silver_write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Valid silver stored partitioned by pickup_date; rows per stored partition."""
    layout = new_layout(spark, "silver_write_partitioned")
    path = layout.work("silver_valid_by_date")
    write_partitioned_valid(spark, table_path(folder, TRIP_RECORDS), path)
    stored = read_table(spark, path, layout.fmt)
    return stored.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("row_count")).orderBy("pickup_date")


def write_partitioned_valid(spark: SparkSession, source: str, path: str) -> None:
    """Store valid silver partitioned by pickup_date, replacing the table.

    Rows are brought together by date first, so that a task sorts a bounded
    part of them and a date has few files; busy dates are split over tasks.

    Spark writes no file at all for an empty partitioned write, which would
    leave a folder that cannot be read back. When no partition folder
    landed, the (empty) valid rows are written unpartitioned instead, so the
    table still reads back empty with its full schema.
    """
    valid = trips.valid(trips.to_silver(read_with_lineage(spark, source)))
    write_table(valid.hint("rebalance", "pickup_date"), path, partition_by=["pickup_date"])
    if not has_partition_folders(spark, path, "pickup_date"):
        write_table(valid, path)


def has_partition_folders(spark: SparkSession, path: str, column: str) -> bool:
    """True when ``path`` holds at least one ``column=value`` folder (a listing, no scan)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{column}=")
               for st in fs.listStatus(jpath))


def refresh_restart(spark: SparkSession, source: str, layout: Layout) -> DataFrame:
    """Resume whatever refresh stopped under ``layout``; rows stored per output."""
    return refresh.refresh_counts_frame(spark, refresh.resume_refresh(spark, source, layout))



LAYER_ROW_COUNTS_SQL = f"""
WITH {trips.silver_sql()}
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM trip_records
UNION ALL SELECT 'bronze', CAST(count(*) AS BIGINT) FROM trip_records
UNION ALL SELECT 'silver_valid', CAST(count(*) AS BIGINT) FROM silver WHERE NOT rejected
UNION ALL SELECT 'silver_rejected', CAST(count(*) AS BIGINT) FROM silver WHERE rejected
"""
