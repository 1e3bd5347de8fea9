"""Pack tokenized documents into fixed-length training sequences.

Documents become token ids plus a closing id 0; longer ones are cut into
pieces of the sequence length. Which lengths share a sequence is decided on
the histogram of piece lengths, so the search costs the same for a thousand
documents as for billions: bin completion takes the longest length left,
searches fillings for the room beside it by branch and bound, and applies the
best one to as many sequences as the counts allow.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
#: Rows of one length are numbered in this many independent groups, so that a common length is not one task's work.
RANK_GROUPS = 64
#: Search steps for one filling before the best one found so far is taken.
SEARCH_STEPS = 4000
#: Text parts whose ids a task remembers before it starts afresh.
REMEMBERED_PARTS = 800_000
PUNCTUATION = ".,;:!?*%&$#|"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _WordIds(dict):
    """Token ids (little-endian 32-bit bytes) by text between blanks.

    The tokenizer ignores case, never joins text across a blank and splits
    letters from the punctuation behind them, so a document's ids are those
    of its parts in a row, and most parts are known from earlier texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        letters = part.rstrip(PUNCTUATION)
        if letters.isalpha() and len(letters) < len(part):
            ids = self[letters] + self[part[len(letters):]]
        else:
            ids = self.encode(part)
        self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > REMEMBERED_PARTS:
            self.clear()
            self[""] = b""
        try:
            text.encode("latin-1")
            text = text.lower()  # beyond Latin-1, lower case can change how accents combine
        except UnicodeEncodeError:
            pass
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: its document, number, first token, length and checksum of its ids.

    Every document ends in id 0, so empty and NULL texts are one piece of one token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(tokenizer.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = words.ids(text.as_py() or "") + bytes(4)
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[first:first + 4 * capacity]
                        rows.append((doc_id, piece, first // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(cut, PIECES)


def _filling(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """Lengths that fill ``room`` with the least waste.

    Depth first, longest first: the first leaf is the best-fit filling and
    becomes the incumbent. A branch ends when even its whole remaining room
    could not beat the incumbent, and a filling that still has room for a
    remaining length is dominated and never a leaf.
    """
    best, best_waste, steps = [], room, 0
    smallest = lengths[-1] if lengths else room + 1
    stack = [(room, 0, [])]
    while stack and best_waste and steps < SEARCH_STEPS:
        free, at, chosen = stack.pop()
        steps += 1
        if free < best_waste:
            best, best_waste = chosen, free
        if free < smallest:
            continue
        while at < len(lengths) and (lengths[at] > free or chosen.count(lengths[at]) >= left[lengths[at]]):
            at += 1
        if at < len(lengths):
            stack.append((free, at + 1, chosen))
            stack.append((free - lengths[at], at, [*chosen, lengths[at]]))
    return best


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, list[int]]]:
    """(first sequence, number of sequences, lengths in each) that together use every length as often as counted.

    Each step uses up at least one length, so there are at most ``capacity`` steps.
    """
    left, plan, sequence = {k: v for k, v in counts.items() if v}, [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        fitting = sorted((k for k, v in left.items() if v and k <= capacity - longest), reverse=True)
        own = [longest, *_filling(capacity - longest, fitting, left)]
        left[longest] += 1
        times = min(left[k] // own.count(k) for k in set(own))
        for k in own:
            left[k] -= times
        left = {k: v for k, v in left.items() if v}
        plan.append((sequence, times, own))
        sequence += times
    return plan


def _slots(plan: list[tuple[int, int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset): where the pieces of a length go, by their rank."""
    used: dict[int, int] = {}
    slots = []
    for sequence, times, lengths in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            slots.append((length, rank, rank + times - 1, sequence, offset))
            used[length] = rank + times
            offset += length
    return slots


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (see :func:`token_pieces`).

    Only the number of pieces per length, at most ``capacity`` values, reaches
    the driver. Repeated rows are packed as often as they occur.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)))
    groups = grouped.groupBy("length", "_group").agg(F.count("*").alias("_rows"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(plan_sequences(counts, capacity)),
        "_length long, _first long, _last long, _sequence long, _offset long")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    # Both lookup tables are bounded: lengths x groups, and the slots of at most `capacity` steps.
    ranked = (grouped.withColumn("_row", F.row_number().over(within))
              .join(F.broadcast(groups), ["length", "_group"])
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1))
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length"))
                        & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
                    F.col("_offset").alias("offset")))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` with their places in training sequences; the tokenizer defaults to TOKENIZER_DIR's."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(stored(token_pieces(docs, path), "packing"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 2048 tokens, one row per piece."""
    return packed_documents(documents(spark, folder))
