"""Similarity digests of documents from their statistically improbable byte windows.

Every 64-byte window is ranked by its entropy: the fewer pairs of equal bytes
it holds, the rarer it is in prose. The rarest window of each neighbourhood is
a feature. Features go into a chain of Bloom filters, a new one whenever the
last is full, and two digests are compared filter by filter: by the bits they
share beyond what chance explains, relative to the most they could share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents

WINDOW = 64
#: Positions among which one window is chosen.
NEIGHBOURHOOD = 48
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Bytes of text worked on at a time: few enough to stay in a core's cache.
BLOCK_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _ranked_windows(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank (rarest lowest, ties by hash) and hash of every window of ``data``."""
    count = len(data) - WINDOW + 1
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[:-d] == data[d:]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    # Pairs of equal bytes change by those of the byte that leaves and of the one that comes.
    first = sum(int(np.count_nonzero(data[:WINDOW - d] == data[d:WINDOW])) for d in range(1, WINDOW))
    pairs = np.empty(count, np.int64)
    pairs[0] = first
    pairs[1:] = first + np.cumsum(behind[WINDOW:].astype(np.int64) - ahead[:count - 1])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[:len(data)], out=sums[1:])
    hashes = (sums[WINDOW:] - sums[:count]) * down[:count]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    rank = (pairs.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
    return rank, hashes


def digests(texts: list[bytes]) -> list[np.ndarray]:
    """Per text its chain of filters, (filters, FILTER_BITS / 8) bytes; a text under 64 bytes is one feature, an empty one none."""
    up, down = _powers(_FACTOR, BLOCK_BYTES + WINDOW), _powers(_INVERSE, BLOCK_BYTES + WINDOW)
    gap, top = bytes(NEIGHBOURHOOD), np.uint64(2 ** 64 - 1)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    # Texts lie one behind the other in blocks; a long one goes on in the next block, overlapping it.
    block, size = [], 0

    def flush() -> None:
        if not block:
            return
        data = np.frombuffer(b"".join(part + gap for _, _, _, part in block), np.uint8)
        rank, hashes = _ranked_windows(data, up, down)
        allowed = np.zeros(len(rank), bool)
        at = 0
        for _, _, _, part in block:
            allowed[at:at + max(len(part) - WINDOW + 1, 0)] = True
            at += len(part) + len(gap)
        rank[~allowed] = top
        padded = np.concatenate([np.full(NEIGHBOURHOOD // 2, top), rank, np.full(NEIGHBOURHOOD // 2, top)])
        least, span = padded, 1
        while span < NEIGHBOURHOOD:
            step = min(span, NEIGHBOURHOOD - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        chosen = np.flatnonzero((least[:len(rank)] == rank) & allowed)
        own = hashes[chosen]
        at = 0
        for k, low, high, part in block:
            a, b = np.searchsorted(chosen, [at + low, at + high])
            found[k].append(own[a:b])
            at += len(part) + len(gap)
        block.clear()

    overlap = WINDOW + NEIGHBOURHOOD
    for k, text in enumerate(texts):
        if 0 < len(text) < WINDOW:
            found[k].append(np.frombuffer(hashlib.blake2b(text, digest_size=8).digest(), np.uint64))
            continue
        stride = BLOCK_BYTES // 2
        for at in range(0, len(text), stride):
            # Windows that start in [at, at + stride), seen with their whole neighbourhood.
            begin = max(0, at - overlap)
            part = text[begin:at + stride + overlap]
            if len(part) < WINDOW:
                continue
            if size + len(part) + len(gap) > BLOCK_BYTES:
                flush()
                size = 0
            block.append((k, at - begin, min(at - begin + stride, len(part)), part))
            size += len(part) + len(gap)
    flush()
    return [_filters(np.concatenate(own)) if own else np.zeros((0, FILTER_BITS // 8), np.uint8) for own in found]


def _filters(features: np.ndarray) -> np.ndarray:
    """Bloom filters of the features in text order, each feature once."""
    features = features[np.sort(np.unique(features, return_index=True)[1])]
    filters = -(-len(features) // FILTER_FEATURES)
    bits = np.zeros(filters * FILTER_BITS, bool)
    base = np.arange(len(features)) // FILTER_FEATURES * FILTER_BITS
    for k in range(HASHES):
        bits[base + ((features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    return np.packbits(bits).reshape(filters, -1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 (unrelated) to 1 (equal): each filter of the shorter chain against its best match, then the mean."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = []
    for own, ones in zip(a, ones_a):
        shared = np.bitwise_count(own & b).sum(axis=1, dtype=np.int64)
        chance = ones * ones_b / FILTER_BITS
        most = np.minimum(ones, ones_b)
        best.append(((shared - chance) / np.maximum(most - chance, 1)).max())
    return float(np.clip(np.mean(best), 0, 1))


def _text(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


def fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every document; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [text.as_py() or "" for text in batch.column(1)]
                own = digests([text.encode("utf-8", "replace") for text in texts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(_text, own), pa.string())],
                    ["doc_id", "n_chars", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_chars long, fingerprint string")


def in_order(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``docs`` (doc_id, text) dealt into sorted ranges of doc_id, each closed by a copy of the row that follows it.

    The copies have ``closing`` set. After the last document comes the first
    again. Rows with equal ids follow in the order of their text, and NULL ids
    come first.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf")))
    cuts = keyed.where("doc_id IS NOT NULL").selectExpr("cast(doc_id AS double) AS at").approxQuantile(
        "at", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    keyed = Bucketizer(inputCol="at", outputCol="range", splits=[-float("inf"), *sorted({0.0, *cuts}), float("inf")]
                       ).transform(keyed.withColumn("at", order))
    # The first row of each range, found without moving any text but its own.
    heads = keyed.groupBy("range").agg(F.min(F.struct("doc_id", F.xxhash64("text").alias("hash"))).alias("head"))
    before = Window.partitionBy(F.lit(0)).orderBy("range")
    last = F.max("range").over(Window.partitionBy(F.lit(0)))
    heads = heads.select(F.col("range").alias("own"), "head", F.coalesce(F.lag("range").over(before), last).alias("to"))
    closing = (keyed.join(F.broadcast(heads), (F.col("range") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
                          & (F.xxhash64("text") == F.col("head.hash")))
               .select(F.col("to").alias("range"), "doc_id", "text").dropDuplicates(["range"]))
    rows = (keyed.select("range", "doc_id", "text", F.lit(False).alias("closing"))
            .unionByName(closing.withColumn("closing", F.lit(True))))
    return (rows.withColumn("hash", F.xxhash64("text")).repartition(ranges, "range")
            .sortWithinPartitions("range", "closing", "doc_id", "hash"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and the next document, and how alike they are.

    The edit replaces the last quarter of a text (code points, rounded down)
    by as much of the start of the next document's text.
    """
    def measured(rows: list[tuple[int, str, bool]]) -> pa.RecordBatch:
        pairs = [(k, doc_id, text) for k, (doc_id, text, closing) in enumerate(rows[:-1]) if not closing]
        edited = []
        for k, _, text in pairs:
            cut = len(text) // 4
            edited.append((text[:len(text) - cut] + rows[k + 1][1][:cut]).encode("utf-8", "replace"))
        own = digests([text.encode("utf-8", "replace") for _, text, _ in rows])
        changed = digests(edited)
        columns = [
            pa.array([doc_id for _, doc_id, _ in pairs], pa.int64()),
            pa.array([len(text) for _, _, text in pairs], pa.int64()),
            pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
            pa.array([_text(own[k]) for k, _, _ in pairs], pa.string()),
            pa.array(map(_text, changed), pa.string()),
            pa.array([likeness(own[k], x) for (k, _, _), x in zip(pairs, changed)], pa.float64()),
            pa.array([likeness(own[k], own[k + 1]) for k, _, _ in pairs], pa.float64())]
        return pa.RecordBatch.from_arrays(
            columns, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, str, bool]] = []
        for batch in batches:
            for doc_id, text, closing in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                             batch.column("closing").to_pylist()):
                rows.append((doc_id, text.as_py() or "", closing))
                if len(rows) > 400:
                    yield measured(rows)
                    rows = rows[-1:]
        if rows:
            yield measured(rows)

    return in_order(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return compare_edits(documents(spark, folder))
