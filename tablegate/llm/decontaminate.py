"""Find benchmark items in training documents: BM25 retrieval, then overlap of question and answer.

The benchmark is the indexed side and every passage of the corpus is a query.
Scores are relative to what an item's own text would score, so one threshold
fits short and long items. Like items lie side by side in groups; where the
largest weights of a group cannot reach the threshold, it is passed over, and
block-max WAND returns every item above the threshold in the others. An item counts as leaked only if both its question and its answer are then found
word for word, for the most part, around the passage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored
from tablegate.plans.inputs import read

#: A passage is so many words; the next begins half as many further on.
PASSAGE_WORDS = 64
#: Share of an item's own score from which a passage retrieves it.
RETRIEVED = 0.6
#: Words of question and of answer are looked for in runs of so many; a shorter question or answer is one run.
RUN_WORDS = 3
#: Share of the runs of question and of answer that must be found.
OVERLAP = 0.5
K1, B = 1.2, 0.75
BLOCK_POSTINGS = 8
#: Groups of neighbouring items whose bounds are taken for all passages of a text at once.
GROUPS = 64
#: Items in one index; more are searched index by index.
INDEX_ITEMS = 20_000
REMEMBERED_WORDS = 600_000


def word(part: str) -> str:
    """The part in lower case without the signs around it."""
    part = part.lower().strip(".,;:!?*%&$#|\"'()")
    if part.isalnum():
        return part
    first, last = 0, len(part)
    while first < last and not part[first].isalnum():
        first += 1
    while last > first and not part[last - 1].isalnum():
        last -= 1
    return part[first:last]


def runs(words: list, length: int = RUN_WORDS) -> set[tuple]:
    """Runs of so many words."""
    return {tuple(words[k:k + length]) for k in range(len(words) - length + 1)}


@dataclass(frozen=True)
class Statistics:
    """Items with words, their mean length, and how many of them hold each word."""

    items: int
    mean: float
    held: Mapping[str, int]


def item_words(*texts: str) -> list[list[str]]:
    """The words of each text of an item."""
    return [[w for w in map(word, text.split()) if w] for text in texts]


class Index:
    """BM25 weights of benchmark items by word, in blocks with their largest weight.

    Words are numbered from 1. Weights are divided by the item's threshold, so
    an item is retrieved from a sum of 1 on. ``statistics`` are those of the
    whole benchmark if ``items`` are a part of it, so that how it is split
    changes no result.
    """

    def __init__(self, items: list[tuple[int, str, str]], statistics: Statistics | None = None):
        self.numbers: dict[str, int] = {}
        split = []
        for item_id, *texts in items:
            own = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in words] for words in item_words(*texts)]
            if own[0] + own[1]:
                split.append((item_id, *own))
        if statistics:
            count, mean, held = statistics.items, statistics.mean, {n: statistics.held[w] for w, n in self.numbers.items()}
        else:
            held = Counter(w for _, question, answer in split for w in set(question + answer))
            count, mean = len(split), sum(len(own[1] + own[2]) for own in split) / max(len(split), 1)
        # Items with the same common words share a language or topic, which keeps a group's largest weights low.
        split.sort(key=lambda own: sorted(set(own[1] + own[2]), key=lambda w: (-held[w], w))[:4])
        self.ids = [own[0] for own in split]
        self.parts = [[(n, runs(part, n)) for part in own[1:] for n in [min(len(part), RUN_WORDS)]] for own in split]
        self.lengths = [len(question + answer) for _, question, answer in split]
        self.group = max(1, -(-len(split) // GROUPS))
        self.postings: dict[int, tuple[list[int], list[float]]] = {w: ([], []) for w in held}
        self.group_most = np.zeros((len(self.numbers) + 1, GROUPS), np.float32)
        for item, (_, question, answer) in enumerate(split):
            length = self.lengths[item]
            weights = {w: max(math.log((count + 1 - held[w]) / (held[w] + 0.5)), 0.01) * n * (K1 + 1)
                       / (n + K1 * (1 - B + B * length / mean)) for w, n in Counter(question + answer).items()}
            least = RETRIEVED * sum(weights.values()) * min(1.0, PASSAGE_WORDS / 2 / length)
            for w, weight in weights.items():
                self.postings[w][0].append(item)
                self.postings[w][1].append(weight / least)
                place = w, item // self.group
                self.group_most[place] = max(self.group_most[place], weight / least)
        self.block_most = {w: [max(own[1][k:k + BLOCK_POSTINGS]) for k in range(0, len(own[1]), BLOCK_POSTINGS)]
                           for w, own in self.postings.items()}

    def groups(self, passages: np.ndarray) -> np.ndarray:
        """(passage, group) pairs that may hold a retrieved item; ``passages`` has a passage's different words per row."""
        bounds = np.zeros((len(passages), GROUPS), np.float32)
        for at in range(0, len(passages), 64):
            bounds[at:at + 64] = self.group_most[passages[at:at + 64]].sum(axis=1)
        return np.argwhere(bounds >= 1 - 1e-4)

    def search(self, words: list[int], group: int) -> list[tuple[int, float]]:
        """Every item of the group whose weights for ``words`` sum to 1 or more, by block-max WAND."""
        end_item = (group + 1) * self.group
        at, found = {}, []
        for w in words:
            own = self.postings[w][0]
            first = bisect_left(own, group * self.group)
            if first < len(own) and own[first] < end_item:
                at[w] = first
        item_at = lambda w: self.postings[w][0][at[w]]
        most = self.group_most[:, group]
        while at:
            order = sorted(at, key=item_at)
            bound, pivot = 0.0, None
            for k, w in enumerate(order):
                bound += most[w]
                if bound >= 1 - 1e-4:
                    pivot = item_at(w)
                    break
            if pivot is None:
                break
            ahead = [w for w in order if item_at(w) <= pivot]
            for w in ahead:
                own = self.postings[w][0]
                while at[w] < len(own) and own[at[w]] < pivot:
                    # Whole blocks that end before the pivot are skipped.
                    end = min((at[w] // BLOCK_POSTINGS + 1) * BLOCK_POSTINGS, len(own))
                    at[w] = end if own[end - 1] < pivot else at[w] + 1
                if at[w] == len(own) or own[at[w]] >= end_item:
                    del at[w]
            ahead = [w for w in ahead if w in at and item_at(w) == pivot]
            if sum(self.block_most[w][at[w] // BLOCK_POSTINGS] for w in ahead) >= 1:
                score = sum(self.postings[w][1][at[w]] for w in ahead)
                if score >= 1:
                    found.append((pivot, score))
            for w in ahead:
                at[w] += 1
                if at[w] == len(self.postings[w][0]) or item_at(w) >= end_item:
                    del at[w]
        return found


class _Numbers(dict):
    """An index's number of each text part seen; 0 for words that it doesn't have."""

    def __init__(self, index: Index):
        super().__init__()
        self.index = index

    def __missing__(self, part: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        own = word(part)
        self[part] = number = self.index.numbers.get(own, 0) if own else -1
        return number


def leaks(text: str | None, index: Index, numbers: _Numbers) -> dict[int, tuple[float, float, float]]:
    """(score, question overlap, answer overlap) by item found in the whole text."""
    parts = (text or "").split()
    own = np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts))
    own = own[own >= 0]
    step = PASSAGE_WORDS // 2
    starts = np.arange(0, max(len(own) - step, 1), step)
    padded = np.concatenate([own, np.zeros(PASSAGE_WORDS, np.int64)])
    passages = np.sort(padded[starts[:, None] + np.arange(PASSAGE_WORDS)], axis=1)
    passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = 0
    found: dict[int, tuple[float, float, float]] = {}
    for k, group in index.groups(passages).tolist():
        start = int(starts[k])
        for item, score in index.search([w for w in passages[k].tolist() if w], group):
            reach = index.lengths[item]
            around = own[max(0, start - reach):start + PASSAGE_WORDS + reach].tolist()
            near = {n: runs(around, n) for n, _ in index.parts[item]}
            shares = [len(part & near[n]) / len(part) if n else 1.0 for n, part in index.parts[item]]
            if min(shares) >= OVERLAP and score > found.get(item, (0.0,))[0]:
                found[item] = (score * RETRIEVED, *shares)
    return found


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes that together hold all of ``benchmark`` (item_id, question, answer), about INDEX_ITEMS in each."""
    items = stored(benchmark.select("item_id", F.coalesce("question", F.lit("")).alias("question"),
                                    F.coalesce("answer", F.lit("")).alias("answer")).distinct(), "benchmark-items")
    count = -(-items.count() // INDEX_ITEMS)
    if count <= 1:
        own = items.collect()
        if own:
            yield Index(sorted(map(tuple, own), key=str))
        return

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sum(item_words(*texts), []) for texts in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(map(len, words), pa.int64()), pa.array(
                [list(set(own)) for own in words], pa.list_(pa.string()))], ["length", "words"])

    words = stored(items.select("question", "answer").mapInArrow(counted, "length long, words array<string>")
                   .where("length > 0"), "benchmark-items")
    size = words.agg(F.count("*"), F.avg("length")).first()
    held = stored(words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("held")), "benchmark-items")
    for k in range(count):
        own = sorted(map(tuple, items.where(F.pmod(F.xxhash64(*items.columns), F.lit(count)) == k).collect()), key=str)
        used = items.sparkSession.createDataFrame([(w,) for w in {w for _, *texts in own for part in item_words(*texts) for w in part}], "word string")
        yield Index(own, Statistics(size[0], size[1] or 0.0, dict(held.join(used, "word", "left_semi").collect())))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, with the score and both overlaps.

    ``docs`` has doc_id and text; NULL and empty texts hold no item, and items without words are never found.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def search(index: Index) -> Callable:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = _Numbers(shared.value)
            for batch in batches:
                rows = [(doc_id, shared.value.ids[item], *values)
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, values in leaks(text.as_py(), shared.value, numbers).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], pa.int64() if k < 2 else pa.float64()) for k in range(5)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return run

    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark):
        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search(index), schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    place = docs.columns.index("text")

    def keep(index: Index) -> Callable:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = _Numbers(shared.value)
            for batch in batches:
                yield batch.filter(pa.array(
                    [not leaks(text.as_py(), shared.value, numbers) for text in batch.column(place)], pa.bool_()))
        return run

    for index in indexes(benchmark):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs


def questions(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's items; the last third of an item's words is its answer."""
    words = F.split("text", r"\s+")
    cut = F.ceil(F.size(words) * 2 / 3).cast("int")
    return read(spark, folder, "benchmark").select(
        F.col("item_id").cast("long"), F.array_join(F.slice(words, 1, cut), " ").alias("question"),
        F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the corpus, per document."""
    return find_leaks(documents(spark, folder), questions(spark, folder))
