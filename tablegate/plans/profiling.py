"""Profiles of the raw trip tables and of the stored silver layers.

Every figure is a distributed aggregate; the results are small frames
(one row per column, table or figure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.columns import clock_to_instant, round_half_up
from tablegate.operators import profile
from tablegate.operators.rules import REASON_COLUMN
from tablegate.plans import refresh, trips
from tablegate.plans.inputs import TAXI_ZONES, TRIP_RECORDS, TRIP_RESENDS, raw_trips, read, table_path
from tablegate.plans.layers import new_layout
from tablegate.sources.files import file_statistics
from tablegate.sources.tables import read_table

RAW_TABLES = (TRIP_RECORDS, TRIP_RESENDS, TAXI_ZONES)
TIMESTAMP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
DESCRIBE_METRICS = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                    ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("max", "max")]


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (NULL or NaN) values per raw trip column, only columns that have some."""
    return profile.missing_counts(raw_trips(spark, folder))


def profile_blank_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Blank text values per string column of the three raw tables."""
    frames = [profile.blank_counts(read(spark, folder, t)).select(F.lit(t).alias("table_name"), "*")
              for t in RAW_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fully repeated rows of each raw table, not counting each first copy."""
    frames = [profile.duplicate_rows(read(spark, folder, t)).select(F.lit(t).alias("table_name"), "*")
              for t in RAW_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Exact statistics of every numeric raw trip column."""
    return profile.describe(raw_trips(spark, folder), exact=True)


def profile_describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every numeric raw trip column with sketched quartiles."""
    return profile.describe(raw_trips(spark, folder), exact=False)


def profile_timestamp_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, quartiles and max of the raw pickup and dropoff clock times."""
    return profile.timestamp_stats(raw_trips(spark, folder), TIMESTAMP_COLUMNS)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values per raw trip column."""
    return profile.approx_distinct(raw_trips(spark, folder))


def approx_heavy_pickup_zones(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of raw trips with a pickup zone, most first.

    Counts per zone are exact (a grouped aggregate with partial counts),
    which meets any approximate bound.
    """
    hot = profile.heavy_hitters(raw_trips(spark, folder), "PULocationID", share, "approx_count")
    return hot.select(F.col("PULocationID").alias("pickup_location_id"), "approx_count")


def profile_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, size and row count of each raw input file; missing files are skipped."""
    stats = file_statistics(spark, [table_path(folder, t) for t in RAW_TABLES])
    return stats.select("file_name", "size_bytes",
                        round_half_up(F.col("size_bytes") / F.lit(1048576.0), 1).alias("size_mib"),
                        "row_count")


def _silver_layers(spark: SparkSession, folder: str, job: str):
    layout = new_layout(spark, job)
    refresh.bronze_stage(spark, table_path(folder, TRIP_RECORDS), layout, job)
    refresh.silver_stage(spark, layout, job)
    return (read_table(spark, layout.silver_valid, layout.fmt),
            read_table(spark, layout.silver_rejected, layout.fmt))


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, column count and column names of the raw tables and the silver layers."""
    valid, rejected = _silver_layers(spark, folder, "profile_shape")
    frames = [profile.shape(read(spark, folder, t), t) for t in RAW_TABLES]
    frames += [profile.shape(valid, "silver_valid"), profile.shape(rejected, "silver_rejected")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _figure(section: str, item, metric: str, value) -> list:
    return [F.lit(section).alias("section"), F.lit(item).cast("string").alias("item"),
            F.lit(metric).alias("metric"), value.cast("double").alias("value")]


def _shape_figures(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(
        F.struct(*_figure("shape", None, "rows", F.col("n"))),
        F.struct(*_figure("shape", None, "columns", F.lit(len(df.columns)))))))


def _describe_figures(df: DataFrame) -> DataFrame:
    stats = profile.describe(df, exact=True)
    entries = [F.struct(F.lit("describe").alias("section"), F.col("column_name").alias("item"),
                        F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
               for label, col in DESCRIBE_METRICS]
    return stats.select(F.inline(F.array(*entries)))


def inspect_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, missing and blank values, repeated rows and statistics of the raw trips, long form."""
    raw = raw_trips(spark, folder)
    missing = profile.missing_counts(raw).select(
        F.lit("missing").alias("section"), F.col("column_name").alias("item"),
        F.lit("missing").alias("metric"), F.col("missing_count").cast("double").alias("value"))
    blank = profile.blank_counts(raw).select(
        F.lit("blank").alias("section"), F.col("column_name").alias("item"),
        F.lit("blank").alias("metric"), F.col("blank_count").cast("double").alias("value"))
    dups = profile.duplicate_rows(raw).select(*_figure("duplicates", None, "duplicate_rows", F.col("duplicate_rows")))
    out = _shape_figures(raw)
    for f in (missing, blank, dups, _describe_figures(raw)):
        out = out.unionByName(f)
    return out


def inspect_silver_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and numeric statistics of the stored valid silver table, long form."""
    valid, _ = _silver_layers(spark, folder, "inspect_silver_valid")
    return _shape_figures(valid).unionByName(_describe_figures(valid))


def inspect_silver_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of the stored rejected table and its rows per whole reason text, long form."""
    _, rejected = _silver_layers(spark, folder, "inspect_silver_rejected")
    reasons = profile.value_counts(rejected, REASON_COLUMN).select(
        F.lit("reason").alias("section"), F.col(REASON_COLUMN).alias("item"),
        F.lit("count").alias("metric"), F.col("count").cast("double").alias("value"))
    return _shape_figures(rejected).unionByName(reasons)


def sample_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A handful of raw trip rows for a first look (a limit is the feature here)."""
    return raw_trips(spark, folder).limit(n)


def silver_sample_rows(spark: SparkSession, folder: str, valid_rows: int = 5, rejected_rows: int = 10) -> DataFrame:
    """A few stored valid and rejected trips for a first look at both layers."""
    valid, rejected = _silver_layers(spark, folder, "silver_sample_rows")
    reason = F.lit(None).cast("string").alias(REASON_COLUMN)
    return (valid.limit(valid_rows).select(F.lit("valid").alias("layer"), *trips.SILVER_COLUMNS, reason)
            .unionByName(rejected.limit(rejected_rows)
                         .select(F.lit("rejected").alias("layer"), *trips.SILVER_COLUMNS, REASON_COLUMN)))


def silver_timestamp_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, quartiles and max of the pickup and dropoff times of the stored valid trips."""
    valid, _ = _silver_layers(spark, folder, "silver_timestamp_stats")
    stats = profile.timestamp_stats(valid, ["pickup_ts", "dropoff_ts"])
    return stats.select("column_name", "count",
                        *(clock_to_instant(c).alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max")))


# Exact statistics stated in DuckDB SQL, for the numeric raw trip columns.
_NUMERIC_RAW = ["VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
                "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"]


def _describe_sql_one(c: str) -> str:
    v = f"CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
            f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM trip_records")


PROFILE_DESCRIBE_SQL = "\nUNION ALL\n".join(_describe_sql_one(c) for c in _NUMERIC_RAW)

PROFILE_MISSING_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                  "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee")
       else "")
    + ") AS BIGINT) AS missing_count FROM trip_records"
    for c in ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
              "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
              "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
              "congestion_surcharge", "Airport_fee"]
) + ") WHERE missing_count > 0 ORDER BY missing_count DESC, column_name"

PROFILE_TIMESTAMP_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, "
    f"make_timestamp(CAST(round(avg(epoch_us({c}))) AS BIGINT)) AS mean, min({c}) AS min, "
    f"make_timestamp(CAST(round(quantile_cont(epoch_us({c}), 0.25)) AS BIGINT)) AS p25, "
    f"make_timestamp(CAST(round(quantile_cont(epoch_us({c}), 0.5)) AS BIGINT)) AS p50, "
    f"make_timestamp(CAST(round(quantile_cont(epoch_us({c}), 0.75)) AS BIGINT)) AS p75, "
    f"max({c}) AS max FROM trip_records"
    for c in TIMESTAMP_COLUMNS)

PROFILE_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) "
    f"AS duplicate_rows"
    for t in RAW_TABLES)

# Rejected rows per whole reason text, as profiled from the stored rejected table.
REJECTION_REASON_COUNTS_SQL = f"""
WITH {trips.silver_sql()}
SELECT {trips.reason_sql()} AS reason, CAST(count(*) AS BIGINT) AS n FROM silver WHERE rejected GROUP BY 1
"""
