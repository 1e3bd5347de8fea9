"""Language of documents from a linear-chain conditional random field over their words.

Texts may switch language midway, so each word gets its own label. Prefixes,
suffixes, letter triples and the word itself give its evidence for each
language; learned transition weights carry evidence to its neighbours; and
forward-backward turns both into the probability of each language at each
word. A document's language is the one with the highest mean over its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents
from tablegate.llm.quality import held_out

UNKNOWN = "und"
TABLE_BITS = 18
#: Words in one chain; longer texts are labelled chain by chain.
CHAIN_WORDS = 64
#: Labelled documents per language that the model is fitted on, at most about so many.
TRAINING_DOCUMENTS = 600
#: Passages taken from each of them, at places spread over the whole text, and words in each.
PASSAGES, PASSAGE_WORDS = 8, 16
EPOCHS = 3
#: Share of familiar words under which a text counts as being in none of the learned languages.
LEAST_FAMILIAR = 0.5
REMEMBERED_WORDS = 500_000


class _Words(dict):
    """Number of each word seen, with the features of those whose evidence is not yet known. 0 is no word."""

    def __init__(self):
        super().__init__()
        self.features = [[0]]
        self.size = 1

    def __missing__(self, part: str) -> int:
        letters = part if part.isalpha() and part.islower() else "".join(filter(str.isalpha, part.lower()))
        if not letters:
            self[part] = 0
            return 0
        if letters != part:
            self[part] = number = self[letters]
            return number
        word = f"^{letters}$".encode("utf-8", "replace")
        grams = [word, *(word[:k] for k in (2, 3, 4)), *(word[-k:] for k in (2, 3, 4))]
        grams += [word[k:k + 3] for k in range(1, len(word) - 3)]
        self.features.append([zlib.crc32(bytes([min(k, 7)]) + g) >> (32 - TABLE_BITS) for k, g in enumerate(grams)])
        self[part] = number = self.size
        self.size += 1
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        parts = (text or "").split()
        return np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))


def _flat(features: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All features in a row, and where each word's begin."""
    counts = np.fromiter(map(len, features), np.int64, len(features))
    return np.fromiter((f for own in features for f in own), np.int64, int(counts.sum())), np.cumsum(counts) - counts


def forward_backward(evidence: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and expected count of each pair of neighbouring labels.

    ``evidence`` is (chains, words, labels) in log space.
    """
    own = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, own.shape[1]):
        now = (ahead[:, t - 1] @ step) * own[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(own.shape[1] - 2, -1, -1):
        now = (own[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = now / now.sum(axis=1, keepdims=True)
    marginal = ahead * back
    marginal /= marginal.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (own[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return marginal, pairs.sum(axis=(0, 1))


def fit(passages: list[tuple[str, str]], epochs: int = EPOCHS, rate: float = 0.3) -> dict | None:
    """Languages, feature weights, transitions and features met, learned from (language, passage) pairs; None without any.

    Passages of different documents are chained at random, which shows the
    model how often a text goes on in its language and how often it switches.
    """
    languages = sorted({lang for lang, _ in passages})
    if not languages:
        return None
    words = _Words()
    tokens = [(languages.index(lang), own[own > 0]) for lang, text in passages for own in [words.numbers(text)]]
    flat, start = _flat(words.features)
    length = np.diff(np.append(start, len(flat)))
    random = np.random.default_rng(11)
    weights, squares = (np.full((1 << TABLE_BITS, len(languages)), x, np.float32) for x in (0, 1e-6))
    moves, move_squares = (np.full((len(languages), len(languages)), x) for x in (0.0, 1e-6))
    for _ in range(epochs):
        order = [tokens[k] for k in random.permutation(len(tokens))]
        labels = np.concatenate([np.full(len(own), lang) for lang, own in order])
        chain = np.concatenate([own for _, own in order])
        if not len(chain):
            return None
        fill = -len(chain) % CHAIN_WORDS
        labels, chain = (np.resize(x, len(x) + fill).reshape(-1, CHAIN_WORDS) for x in (labels, chain))
        for at in range(0, len(chain), 64):
            own, truth = chain[at:at + 64].ravel(), labels[at:at + 64]
            counts = length[own]
            ends = np.cumsum(counts)
            used = flat[np.arange(ends[-1]) - np.repeat(ends - counts - start[own], counts)]
            evidence = np.add.reduceat(weights[used], ends - counts).reshape(*truth.shape, -1)
            marginal, pairs = forward_backward(evidence.astype(np.float64), moves)
            error = (marginal - np.eye(len(languages))[truth]).reshape(len(own), -1) / len(truth)
            touched, place = np.unique(used, return_inverse=True)
            spread = np.repeat(error, counts, axis=0)
            gradient = np.stack([np.bincount(place, spread[:, k]) for k in range(len(languages))], axis=1)
            squares[touched] += gradient ** 2
            weights[touched] -= rate * gradient / np.sqrt(squares[touched])
            seen = np.zeros_like(moves)
            np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            gradient = (pairs - seen) / len(truth)
            move_squares += gradient ** 2
            moves -= rate * gradient / np.sqrt(move_squares)
    met = np.zeros(1 << TABLE_BITS, bool)
    met[flat[1:]] = True  # the first is that of no word
    return {"languages": languages, "weights": weights, "transitions": moves, "met": met}


def labelled_passages(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[tuple[str, str]]:
    """(lang, passage) pairs from about ``most`` documents per language at most, chosen by a hash of their text.

    Passages lie evenly over each whole text. Rows without a language or text are left out.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    # Of different texts, as copies of a chosen one count once.
    texts = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    rates = {r["lang"]: most / r["texts"] for r in texts.collect()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = text.as_py()
                if zlib.crc32(body.encode("utf-8", "replace")) < rates[lang] * 2 ** 32:
                    words = body.split()
                    step = max(PASSAGE_WORDS, len(words) // PASSAGES)
                    rows += [(lang, " ".join(words[at:at + PASSAGE_WORDS])) for at in range(0, len(words), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["lang", "passage"])

    # Copies of a chosen text count once, or one text with very many copies would fill the sample.
    chosen = known.mapInArrow(cut, "lang string, passage string").distinct()
    return sorted((r["lang"], r["passage"]) for r in chosen.collect())


class _Labeller:
    """Languages and scores of texts by a learned model; remembers the evidence of words."""

    def __init__(self, model: dict | None):
        self.model = model
        self.words, self.evidence, self.familiar = _Words(), None, None

    def _numbers(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Word numbers of the texts, some texts at a time, once what the model knows of these words is remembered."""
        for at in range(0, len(texts), 500):
            if self.words.size > REMEMBERED_WORDS:
                self.words, self.evidence, self.familiar = _Words(), None, None
            own = [self.words.numbers(text.as_py()) for text in texts.slice(at, 500)]
            if self.words.features:
                flat, start = _flat(self.words.features)
                new = np.add.reduceat(self.model["weights"][flat], start)
                # The first feature is the whole word: a new word of known parts is familiar too.
                parts = self.model["met"][flat]
                parts[start] = True
                met = np.logical_and.reduceat(parts, start)
                self.evidence = new if self.evidence is None else np.concatenate([self.evidence, new])
                self.familiar = met if self.familiar is None else np.concatenate([self.familiar, met])
                self.evidence[0] = 0
                self.words.features = []
            yield own

    def familiar_shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each text's words whose parts all occur in the learned passages; 0 without a word."""
        return np.array([self.familiar[own[own > 0]].mean() if own.any() else 0.0
                         for some in self._numbers(texts) for own in some])

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if self.model is None:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        names, scores = [], []
        for own in self._numbers(texts):
            best, score = _document_labels(own, self.evidence, self.model["transitions"])
            names += [self.model["languages"][k] if s else UNKNOWN for k, s in zip(best, score)]
            scores.append(score)
        return names, np.concatenate(scores) if scores else np.zeros(0)


def label_languages(docs: DataFrame, model: dict | None) -> DataFrame:
    """doc_id, lang_pred and score (mean probability over the words) of every document.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text when no model could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _Labeller(shared.value)
        for batch in batches:
            names, scores = label(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: dict | None, least: float = LEAST_FAMILIAR) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose words are familiar from the learned languages, ``least`` of them at least.

    A score cannot tell this: it compares the learned languages with each
    other, and one of them always fits best. Without a model every row stays.
    """
    if model is None:
        return docs
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _Labeller(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(label.familiar_shares(batch.column(place)) >= least, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _document_labels(texts: list[np.ndarray], evidence: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best label and its mean probability per text; score 0 where no word has a letter."""
    sums = np.zeros((len(texts), evidence.shape[1]))
    texts = [own[own > 0] for own in texts]
    chains = np.array([-(-len(own) // CHAIN_WORDS) for own in texts])
    if chains.sum():
        padded = np.zeros(int(chains.sum()) * CHAIN_WORDS, np.int64)
        for first, own in zip((np.cumsum(chains) - chains) * CHAIN_WORDS, texts):
            padded[first:first + len(own)] = own
        grid = padded.reshape(-1, CHAIN_WORDS)
        marginal, _ = forward_backward(evidence[grid].astype(np.float64), transitions)
        per_chain = (marginal * (grid > 0)[:, :, None]).sum(axis=1)
        filled = np.flatnonzero(chains)
        sums[filled] = np.add.reduceat(per_chain, (np.cumsum(chains) - chains)[filled])
    sums /= np.maximum([len(own) for own in texts], 1)[:, None]
    return sums.argmax(axis=1), np.clip(sums.max(axis=1), 0, 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out third."""
    docs = documents(spark, folder)
    model = fit(labelled_passages(docs.where(~held_out("doc_id", 3, 1))))
    return (label_languages(docs, model)
            .select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score"))
