"""Near duplicates by SimHash: fingerprints that differ in few bits, found by hashing the balls around them.

Two fingerprints at most three bits apart have balls that meet: one reaches
the meeting point with at most one changed bit, the other with at most two. So
every fingerprint emits its variants as keys, equal keys come together, and
whoever meets there is compared. Three bits apart means that one fingerprint
has an even number of set bits and the other an odd one, so only the even ones
need variants of two changed bits; and of any three bits two lie in the same
half, so both changes can be in one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored, with_values
from tablegate.llm.graph import components

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints link at so many differing bits or fewer. The variants below are made for this radius.
RADIUS = 3
#: Changes that turn a fingerprint into its variants: none, one bit, two bits of one half.
_CLOSE = [0, *(1 << k for k in range(64))]
_CHANGES = np.array(_CLOSE + [1 << a | 1 << b for a, b in combinations(range(64), 2) if a // 32 == b // 32], np.uint64)
_FINGERPRINTS_AT_ONCE = 2000
_PART_BYTES = 32 << 20


def fingerprint(text: str | None) -> int:
    """64 bits, each set if it is in over half the hashes of the text's three-word runs, repeats included.

    A text of one or two words is one run; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    count = max(len(words) - SHINGLE_WORDS + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), ">u8", count)
    held = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8)).reshape(-1, 64)
        held += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * held > count).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every document of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py()) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _variants(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that the fingerprints emit, and for each the number of its change."""
    odd = np.bitwise_count(own) % 2 == 1
    keys = [(own[~odd, None] ^ _CHANGES).ravel(), (own[odd, None] ^ _CHANGES[1:len(_CLOSE)]).ravel()]
    changes = [np.tile(np.arange(len(_CHANGES), dtype=np.uint16), (~odd).sum()),
               np.tile(np.arange(1, len(_CLOSE), dtype=np.uint16), odd.sum())]
    return np.concatenate(keys), np.concatenate(changes)


def _met(keys: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Pairs of fingerprints that link, enough to connect all that meet at the same key.

    Of two that link, one has changed at most one bit. It links with everyone
    else at the key, so it alone is paired with them.
    """
    order = np.lexsort((changes, keys))
    keys, changes = keys[order], changes[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    start = np.flatnonzero(first)[np.cumsum(first) - 1]
    other = np.flatnonzero(~first & (changes[start] < len(_CLOSE)))
    pairs = np.stack([keys[at] ^ _CHANGES[changes[at]] for at in (start[other], other)], axis=1)
    pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= RADIUS]
    return np.unique(pairs, axis=0) if len(pairs) else pairs


def links(own: DataFrame) -> DataFrame:
    """(a, b) between the different fingerprints of ``own``; they connect all that lie within the radius of each other."""
    average = (len(_CHANGES) + len(_CLOSE)) / 2 * 10
    parts = max(int(own.count() * average / _PART_BYTES) + 1, int(own.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _FINGERPRINTS_AT_ONCE):
                values = whole.column(0).slice(at, _FINGERPRINTS_AT_ONCE).to_numpy(zero_copy_only=False)
                keys, changes = _variants(values.view(np.uint64))
                part = ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                keys, changes, part = keys[order], changes[order], part[order]
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts[:-1]]), *(pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                                                  for x in (keys, changes))], ["part", "keys", "changes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def found() -> pa.RecordBatch:
            pairs = _met(*(np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*held), (np.uint64, np.uint16)))).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, k]) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for own_part, *own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if own_part != part and held:
                    yield found()
                    held = []
                part = own_part
                held.append([x.as_py() for x in own])
        if held:
            yield found()

    # Dealt out first: each fingerprint grows to several thousand bytes of keys.
    return (own.repartition(parts).mapInArrow(emit, "part int, keys binary, changes binary")
            .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(meet, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id of every document of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reached by links, the document's own
    included. Texts without words (NULL, empty, blank) share the fingerprint 0,
    which links like any other. Rows with a NULL id take part but name no group;
    a group of such rows only has a NULL component_id.
    """
    printed = stored(fingerprints(docs), "simhash")
    own = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash")
    groups = components(links(own.select("fingerprint"))).withColumnRenamed("id", "fingerprint")
    groups = own.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(with_values(groups.select("fingerprint", "root"), firsts, "root").drop("root"), "simhash")
    return with_values(printed, groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint as hexadecimal digits, and the group that it links to."""
    return near_duplicates(documents(spark, folder)).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
