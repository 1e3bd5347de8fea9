"""Distribute documents over shards of nearly equal bytes with sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie side by
side. A sample in which a document's chance grows with its size gives the
splitters: keys that cut the order into ranges of about equal bytes. A range
that turns out overfull, because one text fills much of it, is subdivided by
document id. Ranges are small enough to be ordered by one task each; a
document's place among all bytes then follows from the totals of the ranges
before its own.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored

SHARDS = 8
#: Ranges that the splitters make, and samples drawn per range.
RANGES = 512
SAMPLES_PER_RANGE = 32


def splitters(keys: DataFrame, ranges: int = RANGES) -> list[float]:
    """Keys that cut ``keys`` (key, doc_id, size) into about ``ranges`` ranges of equal size."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    step = max(total / (ranges * SAMPLES_PER_RANGE), 1.0)
    chance = F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    draws = F.floor(F.col("size") / step + chance)
    cuts = (keys.select("key", draws.alias("draws")).where("draws > 0")
            .agg(F.percentile("key", [k / ranges for k in range(1, ranges)], F.col("draws"))).first()[0])
    return sorted(set(cuts or [0.0]))


def shard(docs: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place in the shard, gapless from 0) of every document.

    Size is the text's UTF-8 bytes plus 1, a NULL text having none. Shards
    differ by about one document's size. Repeated rows each get a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # 53 bits of the hash: a double holds them exactly.
    keys = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftright(F.xxhash64(text), 11).cast("double").alias("key")), "shards")
    cut = Bucketizer(inputCol="key", outputCol="range",
                     splits=[-float("inf"), *splitters(keys, ranges), float("inf")]).transform(keys)
    filled = cut.groupBy("range").agg(F.count("*").alias("rows"))
    # One row per range, of which there are `ranges` at most.
    parts = filled.select("range", F.ceil(F.col("rows") * ranges / F.greatest(
        F.sum("rows").over(Window.partitionBy(F.lit(0))), F.lit(1))).alias("parts"))
    cut = (cut.join(F.broadcast(parts), "range")
           .withColumn("part", F.when(F.col("parts") > 2, F.pmod(F.xxhash64("doc_id"), F.col("parts"))).otherwise(0)))

    in_part = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32")
    all_parts = Window.partitionBy(F.lit(0)).orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = totals.select("range", "part", *(
        F.coalesce(F.sum(c).over(all_parts), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")))
    # By rows: the default frame would add up all equal rows at once.
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = (cut.withColumn("total", F.lit(keys.agg(F.sum("size")).first()[0]))
              .join(F.broadcast(before), ["range", "part"])
              .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
              .withColumn("place", F.col("rows_before") + F.row_number().over(in_part) - 1))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return shard(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
