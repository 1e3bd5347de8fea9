"""The tree of shared beginnings of conversations: who starts alike, for how long, and what sharing it would save.

Equal conversations first collapse into one sequence with a weight and the list
of those that end there; only different sequences are cut into prefixes. A
sequence that is no proper prefix of another is a leaf. Every other figure is a
sum over the prefixes of weighted sequences, so no subtree is ever walked.

Prefixes are known by 128 bits: each turn's hash covers its place, role and
text, and a prefix is the XOR of its turns' hashes. That lets the rows of one
conversation lie in several tasks, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.corpus import stored, with_values

WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids that agree in all but so many low bits are listed together before a list is hashed.
LIST_BITS = 12
_PREFIX = ("first_hash", "second_hash")


def _running(rows: DataFrame, order: list[Column], values: dict[str, tuple[Column, str]]) -> DataFrame:
    """``rows`` (conv_id, range, ...) with running values per conversation, across ranges.

    ``values`` gives per new column what it adds up and the aggregate that does
    so ("sum" or "bit_xor"). Only conversations cut by a border between ranges
    need earlier ranges' totals: at most one for each border.
    """
    def total(name: str) -> Column:
        return getattr(F, values[name][1])(name)

    here = rows.withColumns({name: value for name, (value, _) in values.items()})
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (here.groupBy("conv_id", "range").agg(*(total(name).alias(name) for name in values))
              .select("conv_id", "range", *(total(name).over(earlier).alias(f"_{name}") for name in values),
                      F.row_number().over(Window.partitionBy("conv_id").orderBy("range")).alias("_cut"))
              .where("_cut > 1").drop("_cut"))
    local = Window.partitionBy("conv_id", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = here.withColumns({name: total(name).over(local) for name in values}).join(
        F.broadcast(before), ["conv_id", "range"], "left")
    return joined.withColumns({
        name: F.col(name).bitwiseXOR(F.coalesce(f"_{name}", F.lit(0).cast("long"))) if kind == "bit_xor"
        else F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name, (_, kind) in values.items()
    }).drop(*(f"_{name}" for name in values))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role, text and range of every turn that has a conv_id.

    Turns are ordered by ``turn``, NULL first, then role and text; NULL roles
    and texts become empty. ``range`` names the part of the table that holds the
    row: the rows of a long conversation lie in several.
    """
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(rows.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()), "conversation-trie")
    return _running(rows, order, {"position": (F.lit(1).cast("long"), "sum")}).drop("turn")


def _sequences(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, hashes, depth and words of every whole conversation, those without turns included."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("position", *_PREFIX, "words")).alias("last"))
    return conversations.join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{name}", F.lit(0).cast("long")).alias(name) for name in _PREFIX),
        F.coalesce("last.position", F.lit(0).cast("long")).alias("length"),
        F.coalesce("last.words", F.lit(0).cast("long")).alias("all_words"))


def _ends(whole: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each prefix."""
    lists = whole.groupBy(*_PREFIX, F.shiftright("conv_id", LIST_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = state = None
        for batch in batches:
            done = []
            for *prefix, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if prefix == held:
                    state.update(b",")
                else:
                    if held:
                        done.append((*held, state.hexdigest()))
                    held, state = prefix, hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        if held:
            yield rows([(*held, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in done], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
            [*_PREFIX, "ends_sha256"])

    return (lists.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "part").select(*_PREFIX, "ids")
            .mapInArrow(digest, "first_hash long, second_hash long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. ``conversations`` (conv_id) may
    name further conversations, which have no turns; they end at the root.
    Turns without a conv_id belong to none and are left out; repeated rows are
    repeated turns. Without conversations there are no nodes.

    Columns, all long but the last: conv_id, the smallest among the
    conversations that start so; depth in turns; parent_conv_id, that of the
    beginning one turn shorter; n_convs that start so; n_children; n_leaves,
    the nodes without children in the subtree; saved_tokens, the words that
    need not be stored or computed again if every node of the subtree is kept
    once; ends_sha256 of the ids that end there.
    """
    numbered = numbered_turns(turns)
    hashes = {"first_hash": (F.xxhash64("position", "role", "text"), "bit_xor"),
              "second_hash": (F.xxhash64("text", F.lit("second"), "role", "position"), "bit_xor"),
              "words": (F.regexp_count("text", F.lit(WORD)).cast("long"), "sum")}
    own = numbered.withColumns({f"own_{name}": value for name, (value, _) in hashes.items()})
    prefixes = stored(_running(own, [F.col("position")], hashes).drop("role", "text", "range"), "conversation-trie")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    whole = stored(_sequences(prefixes, ids.distinct()), "conversation-trie")

    sequences = stored(whole.groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("length").alias("length"),
        F.max("all_words").alias("all_words")), "conversation-trie")
    cut = (sequences.drop(*_PREFIX).join(prefixes, "conv_id")
           .unionByName(sequences.drop(*_PREFIX).withColumns(
               {name: F.lit(0).cast("long") for name in prefixes.columns if name != "conv_id"})))
    inner = cut.where("position < length").select(*_PREFIX).distinct()
    leaves = sequences.join(inner, list(_PREFIX), "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    cut = stored(cut.join(leaves, "conv_id", "left"), "conversation-trie")

    # A node counts for the smallest leaf below it, so what a leaf counts is one path that ends in it.
    counted = (cut.where("leaf").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.max("own_words").alias("own_words"))
               .groupBy("conv_id").agg(F.sum("own_words").alias("counted")))
    smallest = F.min(F.when(F.col("leaf"), F.struct("conv_id", "counted", "all_words")))
    nodes = cut.join(counted, "conv_id", "left").groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.max("position").alias("depth"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"), F.max(F.col("words") - F.col("own_words")).alias("above"),
        F.sum(F.col("weight") * F.col("all_words")).alias("all_words"), F.sum("counted").alias("counted"), smallest.alias("smallest"),
        *(F.first(F.col(name).bitwiseXOR(F.col(f"own_{name}"))).alias(f"parent_{name}") for name in _PREFIX))
    # Words of all conversations below the parent, less those of the subtree's different nodes.
    different = F.col("counted") - F.col("smallest.counted") + F.col("smallest.all_words") - F.col("above")
    nodes = stored(nodes.withColumn("saved_tokens", F.col("all_words") - F.col("n_convs") * F.col("above") - different)
                   .drop("all_words", "counted", "smallest", "above"), "conversation-trie")

    parent = [f"parent_{name}" for name in _PREFIX]
    below = nodes.where("depth > 0")
    children = below.groupBy(*(F.col(p).alias(name) for p, name in zip(parent, _PREFIX))).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*(F.col(name).alias(p) for p, name in zip(parent, _PREFIX)), F.col("conv_id").alias("parent_conv_id"))
    named = with_values(below, parents, *parent).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return named.join(children, list(_PREFIX), "left").join(_ends(whole), list(_PREFIX), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
