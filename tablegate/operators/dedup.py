"""Keeping one row per key, and counting distinct rows: one grouped aggregate each.

Partial aggregation on the map side means that even a key held by a third of
all rows arrives at its reducer as one row per map task, never as the raw group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str], prefer_highest: list[str] | None = None) -> DataFrame:
    """Exactly one input row per distinct key (NULL keys equal each other).

    Without ``prefer_highest`` the survivor is the row whose remaining
    columns form the smallest struct. With it, the row with the highest
    values of those columns wins (for example the latest ``ingest_timestamp``),
    the remaining columns breaking ties, so reruns keep the same row
    whatever the input order.
    """
    first = [c for c in prefer_highest or [] if c not in keys]
    order = first + [c for c in df.columns if c not in keys and c not in first]
    if not order:
        return df.dropDuplicates(keys)
    pick = F.max if first else F.min
    rows = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(pick(F.struct(*[F.col(f"`{c}`") for c in order])).alias("_row"))
    return rows.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_row.`{c}`").alias(c) for c in df.columns])


def row_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row ``total, distinct_count`` over ``columns`` (NULL equal to NULL), exactly."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total"),
                      F.count(F.lit(1)).alias("distinct_count"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` (NULL equal to NULL)."""
    return df.dropDuplicates()
