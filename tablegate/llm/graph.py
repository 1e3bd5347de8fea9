"""Connected components of graphs that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.corpus import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, root) of every node of ``edges`` (a, b: long); root is the smallest id connected to it.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them, until all components are stars.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(edges.join(least, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(
            F.col("b").alias("a"), "low"))).alias("edge")).select("edge.a", F.col("edge.low").alias("b"))
            .where("a <> b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
