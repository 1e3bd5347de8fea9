"""Small corpora, invented for the tests, with the rows that real ones surprise with."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "ti", "vo", "zu") for b in ("ban", "dor", "fel", "gim", "nus", "pax", "rit", "sol")]


def prose(seed: int, words: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text): NULL and repeated ids, repeated rows, NULL, empty, blank, tiny and very long texts."""
    return [(1, prose(1, 40)), (1, prose(1, 40)), (2, prose(1, 40)), (3, None), (4, ""), (5, " \n\t "), (6, "one two"),
            (7, prose(2, 60_000)), (None, prose(3, 50)), (None, None), (8, "é中 😀 \u0000x"), (9, "\n\n".join([prose(4, 12)] * 3))]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    """The odd rows with extra columns named like the operators' own."""
    extra = ("score double, size long, shard int, key string, part int, range int, id long, root long, words int, "
             "_id string, _dropped int, _doc_id int, _text_id long")
    return spark.createDataFrame([(*row, 0.5, 1, 2, "k", 3, 4, 5, 6, 7, "i", 8, 9, 10) for row in odd_rows],
                                 f"doc_id long, text string, {extra}")


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
