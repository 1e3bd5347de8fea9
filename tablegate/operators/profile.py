"""Table profiling as distributed aggregates: only small summaries leave the cluster.

Each function returns a DataFrame. Floating-point NaN counts as missing and
is treated as NULL in statistics and in row comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
                               TimestampNTZType, TimestampType, ByteType)

from tablegate.functions.columns import clock_micros, clock_time, is_blank, nan_to_null
from tablegate.operators.dedup import row_counts
from tablegate.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)
QUARTILES = [0.25, 0.5, 0.75]
DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating-point columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    """Text columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (FloatType, DoubleType))


def _missing(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    return col.isNull() | F.isnan(col) if _is_float(df, c) else col.isNull()


def _clean(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    return nan_to_null(col) if _is_float(df, c) else col


def _long(counts: DataFrame, names: list[str], value: str) -> DataFrame:
    """Turn a one-row frame of per-column counters into (column_name, value) rows."""
    entries = [F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("bigint").alias(value)) for n in names]
    return counts.select(F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL or NaN values; columns without any are left out; most first."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    return (_long(counts, df.columns, "missing_count").filter(F.col("missing_count") > 0)
            .orderBy(F.desc("missing_count"), F.asc("column_name")))


def blank_counts(df: DataFrame) -> DataFrame:
    """Per string column: empty or all-white-space values (NULL is not blank)."""
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, blank_count bigint")
    counts = df.agg(*[F.count_if(is_blank(F.col(f"`{c}`"))).alias(c) for c in cols])
    return _long(counts, cols, "blank_count").filter(F.col("blank_count") > 0)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``row_count`` and ``duplicate_rows`` = rows minus distinct rows (NaN as NULL)."""
    cleaned = df.select(*[_clean(df, c).alias(c) for c in df.columns])
    counts = row_counts(cleaned, list(df.columns))
    return counts.select(F.col("total").alias("row_count"),
                         (F.col("total") - F.col("distinct_count")).cast("bigint").alias("duplicate_rows"))


def _moments(df: DataFrame, cols: list[str], values, exact_mean: bool = False) -> DataFrame:
    """count, mean, sample deviation, min and max per column in one aggregate.

    With ``exact_mean`` the mean of integer values is taken in DECIMAL(38, 0)
    arithmetic, which stays exact where a double sum of large values
    (epoch microseconds) would drift.
    """
    aggs = []
    for c in cols:
        v = values(c)
        mean = F.avg(v.cast("decimal(38,0)")) if exact_mean else F.avg(v)
        aggs += [F.count(v).alias(f"{c}|count"), mean.alias(f"{c}|mean"),
                 F.stddev_samp(v).alias(f"{c}|std"), F.min(v).alias(f"{c}|min"), F.max(v).alias(f"{c}|max")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"`{c}|count`").cast("bigint").alias("count"),
                        F.col(f"`{c}|mean`").cast("double").alias("mean"),
                        F.col(f"`{c}|std`").cast("double").alias("std"),
                        F.col(f"`{c}|min`").cast("double").alias("min"),
                        F.col(f"`{c}|max`").cast("double").alias("max")) for c in cols]
    return row.select(F.inline(F.array(*entries)))


def describe(df: DataFrame, columns: list[str] | None = None, exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per numeric column.

    ``exact=True`` interpolates quartiles between order statistics at rank
    ``q * (count - 1)`` (see :mod:`tablegate.operators.quantiles`);
    ``exact=False`` uses ``percentile_approx`` sketches, whose rank error is
    at most ``count / accuracy``, in the same single aggregate as the moments.
    """
    cols = columns if columns is not None else numeric_columns(df)
    def values(c):
        return _clean(df, c).cast("double")

    moments = _moments(df, cols, values)
    if exact:
        quart = exact_quantiles(df, {c: values(c) for c in cols}, QUARTILES)
        wide = quart.groupBy("column_name").agg(
            *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
              for q, name in zip(QUARTILES, ("p25", "p50", "p75"))])
    else:
        row = df.agg(*[F.percentile_approx(values(c), QUARTILES, accuracy).alias(c) for c in cols])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`")[0].alias("p25"),
                            F.col(f"`{c}`")[1].alias("p50"), F.col(f"`{c}`")[2].alias("p75")) for c in cols]
        wide = row.select(F.inline(F.array(*entries)))
    return moments.join(wide, "column_name", "left").select(*DESCRIBE_COLUMNS)


def timestamp_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, min, quartiles and max of zone-less timestamp columns.

    Computed on microseconds since the epoch, then turned back into clock
    times; mean and quartiles are rounded to the microsecond.
    """
    def values(c):
        t = df.schema[c].dataType
        col = F.col(f"`{c}`")
        if isinstance(t, TimestampNTZType):
            return clock_micros(col)
        if isinstance(t, TimestampType):
            return F.unix_micros(col)
        raise TypeError(f"{c} is not a timestamp column")

    moments = _moments(df, columns, values, exact_mean=True)
    quart = exact_quantiles(df, {c: values(c) for c in columns}, QUARTILES)
    wide = quart.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
          for q, name in zip(QUARTILES, ("p25", "p50", "p75"))])
    joined = moments.join(wide, "column_name", "left")

    def as_ts(c):
        return clock_time(F.round(F.col(c)).cast("bigint"))

    return joined.select("column_name", "count", as_ts("mean").alias("mean"), as_ts("min").alias("min"),
                         as_ts("p25").alias("p25"), as_ts("p50").alias("p50"), as_ts("p75").alias("p75"),
                         as_ts("max").alias("max"))


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact non-NULL count and HyperLogLog++ distinct estimate per column.

    The estimate never exceeds the non-NULL count. Each column's sketch is
    a fixed-size register array, merged across partitions.
    """
    aggs = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"{c}|n"), F.approx_count_distinct(col, rsd).alias(f"{c}|d")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}|n`").cast("bigint").alias("non_null_count"),
                        F.least(F.col(f"`{c}|d`"), F.col(f"`{c}|n`")).cast("bigint").alias("approx_distinct"))
               for c in df.columns]
    return row.select(F.inline(F.array(*entries)))


def shape(df: DataFrame, name: str) -> DataFrame:
    """Row count, column count and column names of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per distinct value of ``column``, most frequent first."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.desc(name), F.asc(column)))


def heavy_hitters(df: DataFrame, column: str, share: float, name: str = "count") -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the non-NULL rows, most frequent first.

    Counts come from one grouped aggregate with map-side partial counts, so a
    value held by a third of all rows never reaches a task as raw rows; the
    total is the sum of those counts (one number to the driver).
    """
    counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(name)))
    total = counts.agg(F.sum(name)).first()[0] or 0
    return counts.filter(F.col(name) >= F.lit(share * total)).orderBy(F.desc(name), F.asc(column))
