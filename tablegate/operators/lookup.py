"""Attaching columns of a small lookup table by key.

The lookup side is first reduced to one row per key (the smallest row of
each key, so repeated keys can never repeat fact rows and a rerun picks
the same row). The joins carry no hints: adaptive execution broadcasts the
lookup when its real size allows, and splits hot keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def one_row_per_key(dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The lookup reduced to ``key`` plus ``columns``, one deterministic row per key."""
    picked = dim.groupBy(F.col(key)).agg(F.min(F.struct(*[F.col(c) for c in columns])).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def attach(df: DataFrame, df_key: str, dim: DataFrame, dim_key: str,
           columns: dict[str, str]) -> DataFrame:
    """Left-join ``columns`` (lookup column -> output name) onto ``df`` by key.

    Every row of ``df`` is kept exactly once; unmatched or NULL keys get
    NULLs.
    """
    reduced = one_row_per_key(dim, dim_key, list(columns))
    side = reduced.select(F.col(dim_key).alias("_lookup_key"),
                          *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = df.join(side, df[df_key] == side["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def missing_keys(df: DataFrame, df_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL key has no lookup row (a left anti join)."""
    side = dim.select(F.col(dim_key).alias("_lookup_key")).distinct()
    return df.filter(F.col(df_key).isNotNull()).join(side, df[df_key] == side["_lookup_key"], "left_anti")
