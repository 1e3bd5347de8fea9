"""The highest-scoring documents of each query, by a search that mixes list-at-a-time and document-at-a-time.

The corpus is indexed in segments of bounded size. In each, a query's short
lists are added up into one list of sums. That list and the long ones then
advance together, range of documents by range: a range is scored only if the
largest values of its lists could reach the query's k best, and skipped
otherwise. Scores are whole numbers, so every cluster gives the same ranks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored
from tablegate.plans.inputs import read

BEST = 20
#: Share of document length in a score's damping, of 100.
LENGTH_SHARE = 25
SEGMENT_DOCUMENTS, SEGMENT_BYTES = 4096, 32 << 20
#: Documents scored or skipped together.
RANGE = 64
#: A list is long if it holds over one in so many documents of its segment.
LONG = 16
#: Queries searched at a time. Each block of queries reads the index once.
BLOCK_QUERIES = 5000

# Bytes of terms are digits, letters and all of UTF-8 beyond ASCII; the others part them.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The text's terms in order: runs of digits, letters and other non-ASCII signs, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


class _Numbers(dict):
    """Numbers terms in the order in which they are first seen."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def segments(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text): one row per segment, its lists sorted by term and then document."""
    schema = ("doc_ids array<long>, lengths binary, filled long, all_terms long, terms array<string>, held array<long>, "
              "places binary, counts binary")

    def segment(ids: list, lengths: list[int], numbers: _Numbers, seen: list[np.ndarray]) -> pa.RecordBatch:
        place = np.repeat(np.arange(len(ids), dtype=np.int64), lengths)
        keys, counts = np.unique((np.concatenate(seen) << 32) | place, return_counts=True)
        held = np.bincount(keys >> 32, minlength=len(numbers))
        values = [ids, np.array(lengths, np.int64).tobytes(), sum(n > 0 for n in lengths), sum(lengths),
                  [term.decode() for term in numbers], held, (keys & 0xFFFFFFFF).astype(np.int32).tobytes(),
                  counts.astype(np.int32).tobytes()]
        kinds = (pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()),
                 pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)],
                                          ["doc_ids", "lengths", "filled", "all_terms", "terms", "held", "places", "counts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, numbers, seen, size = [], [], _Numbers(), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = terms(text.as_py())
                ids.append(doc_id)
                lengths.append(len(own))
                seen.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
                size += 8 * len(own)
                if len(ids) == SEGMENT_DOCUMENTS or size >= SEGMENT_BYTES:
                    yield segment(ids, lengths, numbers, seen)
                    ids, lengths, numbers, seen, size = [], [], _Numbers(), [], 0
        if ids:
            yield segment(ids, lengths, numbers, seen)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, schema)


class Lists:
    """A segment's lists with the score, before the term's weight, of each document in them."""

    def __init__(self, row: dict, filled: int, all_terms: int):
        self.ids = row["doc_ids"]
        lengths = np.frombuffer(row["lengths"], np.int64)
        self.damping = 12 * (100 - LENGTH_SHARE + LENGTH_SHARE * lengths * filled // max(all_terms, 1))
        self.numbers = {term: k for k, term in enumerate(row["terms"])}
        self.ends = np.cumsum([0, *row["held"]])
        self.places, self.counts = (np.frombuffer(row[name], np.int32) for name in ("places", "counts"))
        self.ranges = -(-len(self.ids) // RANGE)
        self.short: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.long: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, term: str) -> None:
        """Make the term's list ready: as places and scores if it is short, else as scores by range with each range's largest."""
        number = self.numbers.get(term)
        if number is None or term in self.short or term in self.long:
            return
        own = slice(self.ends[number], self.ends[number + 1])
        places, counts = self.places[own], self.counts[own].astype(np.int64)
        scores = 1_000_000_000 * counts // (1000 * counts + self.damping[places])
        if len(places) * LONG <= len(self.ids):
            self.short[term] = places, scores
        else:
            spread = np.zeros(self.ranges * RANGE, np.int64)
            spread[places] = scores
            spread = spread.reshape(-1, RANGE)
            self.long[term] = spread, spread.max(axis=1)

    def search(self, query: list[tuple[str, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents that score ``least`` or more, the BEST best among them at least.

        ``query`` has different terms with their weights.
        """
        sums = np.zeros(self.ranges * RANGE, np.int64)
        for term, weight in query:
            if term in self.short:
                places, scores = self.short[term]
                sums[places] += weight * scores
        sums = sums.reshape(-1, RANGE)
        lists = [(*self.long[term], weight) for term, weight in query if term in self.long]
        bounds = sums.max(axis=1)
        for _, most, weight in lists:
            bounds += weight * most
        found: list[tuple[np.ndarray, np.ndarray]] = []
        best = np.zeros(0, np.int64)
        for at in np.argsort(-bounds, kind="stable").tolist():
            if bounds[at] < least:
                break
            scores = sums[at].copy()
            for spread, _, weight in lists:
                scores += weight * spread[at]
            good = np.flatnonzero(scores >= least)
            if len(good):
                found.append((good + at * RANGE, scores[good]))
                best = np.sort(np.concatenate([best, scores[good]]))[-BEST:]
                if len(best) == BEST:
                    least = max(least, int(best[0]))
        if not found:
            return np.zeros(0, np.int64), best
        places, scores = (np.concatenate(x) for x in zip(*found))
        return places[scores >= least], scores[scores >= least]


def _weights(index: DataFrame, asked: DataFrame, filled: int) -> dict[str, int]:
    """Weight of each term of ``asked`` (term) that the index holds, by the number of documents that hold it."""
    held = (index.select(F.explode(F.arrays_zip("terms", "held")).alias("own")).select("own.terms", "own.held")
            .join(asked, F.col("terms") == F.col("term"), "left_semi").groupBy("terms").agg(F.sum("held").alias("held")))
    return {row["terms"]: math.floor(1000 * math.log((2 * filled + 2) / (2 * row["held"] + 1))) for row in held.collect()}


def rank(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """item_id, rank, doc_id and score of the BEST highest-scoring documents of each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Only scores
    above 0 count, so a query may have fewer documents or none; NULL and empty
    texts have no terms. Equal scores rank by ascending doc_id, NULL last. Rows
    repeated in ``docs`` rank one after another; repeated queries count once,
    and different texts under one item_id are ranked each by itself.
    """
    spark = docs.sparkSession
    index = stored(segments(docs), "ranked-search")
    filled, all_terms = (n or 0 for n in index.agg(F.sum("filled"), F.sum("all_terms")).first())
    asked = stored(queries.select(F.col("item_id").cast("long"), "text").distinct()
                   .withColumn("query", F.xxhash64("item_id", "text")), "ranked-search")
    blocks = -(-asked.count() // BLOCK_QUERIES)
    found = spark.createDataFrame([], "query long, item_id long, doc_id long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod("query", F.lit(blocks)) == block).collect()
        split = {(row["query"], row["item_id"]): Counter(term.decode() for term in terms(row["text"])) for row in own}
        words = spark.createDataFrame([(word,) for word in set().union(*split.values())], "term string")
        weights = _weights(index, words, filled)
        shared = spark.sparkContext.broadcast(
            {query: [(term, n * weights[term]) for term, n in own.items() if weights.get(term)] for query, own in split.items()})

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best: dict[tuple, list[tuple]] = {query: [] for query in shared.value}
            for batch in batches:
                for k in range(batch.num_rows):
                    lists = Lists(batch.slice(k, 1).to_pylist()[0], filled, all_terms)
                    for term in {term for query in shared.value.values() for term, _ in query}:
                        lists.open(term)
                    for query, weighted in shared.value.items():
                        held = best[query]
                        places, scores = lists.search(weighted, held[-1][0] if len(held) == BEST else 1)
                        held += zip(scores.tolist(), (lists.ids[place] for place in places))
                        held.sort(key=lambda own: (-own[0], own[1] is None, own[1]))
                        del held[BEST:]
            rows = [(*query, doc_id, score) for query, held in best.items() for score, doc_id in held]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                             ["query", "item_id", "doc_id", "score"])

        found = found.union(index.select("doc_ids", "lengths", "terms", "held", "places", "counts")
                            .mapInArrow(search, found.schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return rank(documents(spark, folder), read(spark, folder, "benchmark").select("item_id", "text"))
