"""Quality scores from a hashed word n-gram logistic regression.

Each word counts twice: by its letters, and by its form (case, and the signs
around the letters), since boilerplate and markup debris show in the form
whatever the words are. Single words and neighbouring pairs of both are hashed
into one weight table, learned by follow-the-regularised-leader updates. A
score is the logistic of the bias and the mean weight over a text's n-grams.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents
from tablegate.plans.inputs import read

TABLE_BITS = 20
#: Labelled documents that the model is fitted on, at most about so many.
TRAINING_DOCUMENTS = 6000
EPOCHS = 4
GOOD_SCORE = 0.3
REMEMBERED_WORDS = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")


def _form(word: str) -> str:
    """The word with each run of letters as A (capitals), Aa (capitalised) or a, and digits as 0."""
    def case(run: re.Match) -> str:
        own = run[0]
        return "A" if own.isupper() and len(own) > 1 else "Aa" if own[0].isupper() else "a"
    return re.sub(r"\d+", "0", _LETTERS.sub(case, word))


class _Words(dict):
    """Two 32-bit hashes by word: of its lower-case letters (high half) and of its form (low half)."""

    def __missing__(self, word: str) -> int:
        letters = "".join(_LETTERS.findall(word.lower()))
        value = zlib.crc32(letters.encode("utf-8", "replace")) << 31 | zlib.crc32(_form(word).encode("utf-8", "replace")) >> 1
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = value
        return value


def ngrams(text: str | None, words: _Words) -> np.ndarray:
    """Places in the weight table of every n-gram of the text, as often as they occur."""
    parts = (text or "").split()
    own = np.fromiter(map(words.__getitem__, parts), np.int64, len(parts)).view(np.uint64)
    letters, forms = own >> np.uint64(31), own & np.uint64(0x7FFFFFFF)
    grams = [letters * np.uint64(0x9E3779B97F4A7C15), forms * np.uint64(0xC2B2AE3D27D4EB4F)]
    grams += [g[:-1] * np.uint64(31) + g[1:] * np.uint64(0xD6E8FEB86659FD93) for g in grams]
    return (np.concatenate(grams) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def fit(examples: list[tuple[np.ndarray, int]], alpha: float = 2.0, beta: float = 0.02,
        l1: float = 0.002, l2: float = 0.0, epochs: int = EPOCHS) -> tuple[float, np.ndarray]:
    """Bias and weight table by per-coordinate follow-the-regularised-leader updates.

    Without examples every weight is 0, so every score is 0.5.
    """
    size = (1 << TABLE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    sparse = []
    for grams, label in examples:
        at, counts = np.unique(grams, return_counts=True)
        sparse.append((np.append(at, size - 1), np.append(counts / max(len(grams), 1), 1.0), label))
    for _ in range(epochs):
        for k in order.permutation(len(sparse)):
            at, x, label = sparse[k]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            total = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(n[at])) / alpha * w
            n[at] = total
    table = weights(np.arange(size))
    return float(table[-1]), table[:-1].astype(np.float32)


def labelled_ngrams(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[tuple[np.ndarray, int]]:
    """N-grams and labels of about ``most`` labelled documents at most, chosen by a hash of the document id.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1); rows without an id or label are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int"))
    share = min(1.0, most / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            grams = [ngrams(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.binary()), batch.column(2)], ["grams", "label"])

    # The sample is bounded by `most`, so it can be sent to every executor.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id")
            .mapInArrow(extract, "grams binary, label int").collect())
    return [(np.frombuffer(r["grams"], np.int32), r["label"]) for r in rows]


def score(docs: DataFrame, model: tuple[float, np.ndarray], good: float = GOOD_SCORE) -> DataFrame:
    """doc_id, score (0 to 1) and predicted label of every document; a text without words scores by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, table = shared.value
        words = _Words()
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for k, text in enumerate(batch.column(1)):
                grams = ngrams(text.as_py(), words)
                sums[k] = table[grams].mean(dtype=np.float64) if len(grams) else 0.0
            scores = 1 / (1 + np.exp(-np.clip(bias + sums, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= good).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by the checksum of its id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out fifth."""
    docs = documents(spark, folder)
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(labelled_ngrams(docs, labels.where(~held_out("doc_id", 5, 0))))
    return score(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")
