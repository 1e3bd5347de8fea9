"""Reading corpus tables, storing intermediate results in the shared folder, and joins that busy keys don't slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.plans.inputs import read
from tablegate.sources.workspace import run_folder

#: A key with more than this share of a table's rows is busy; there are at most so many as the share's inverse.
BUSY_SHARE = 0.001


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus folder: doc_id, text, lang, source, n_chars."""
    return read(spark, folder, "documents")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` under the session's shared folder and read it back.

    This cuts the lineage: later steps restart from files that every executor
    can read, so losing an executor never recomputes or changes earlier steps.
    """
    path = run_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_values(frame: DataFrame, values: DataFrame, *keys: str) -> DataFrame:
    """``frame`` left-joined with ``values``, which has one row for each combination of ``keys``.

    Keys with over BUSY_SHARE of the rows are at most 1 / BUSY_SHARE in number:
    their values are broadcast, so that their rows stay where they are. All
    other rows are shuffled by key. ``frame`` is read three times.
    """
    counts = frame.groupBy(*keys).agg(F.count("*").alias("_rows"))
    total = frame.agg(F.count("*")).first()[0]
    busy = F.broadcast(counts.where(F.col("_rows") > total * BUSY_SHARE).drop("_rows"))
    held = F.broadcast(values.join(busy, list(keys), "left_semi"))
    return (frame.join(busy, list(keys), "left_semi").join(held, list(keys), "left")
            .unionByName(frame.join(busy, list(keys), "left_anti").join(values, list(keys), "left")))
