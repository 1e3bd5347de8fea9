from __future__ import annotations

import math
import random
import re
from collections import Counter

from tablegate.llm import ranked_search
from tests.llm.conftest import WORDS, prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, queries, best=20):
    """Ranks by scoring every document for every query."""
    def count(text):
        return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counted = [(doc_id, count(text)) for doc_id, text in docs]
    filled, all_terms = sum(bool(own) for _, own in counted), sum(own.total() for _, own in counted)
    held = Counter(term for _, own in counted for term in own)
    ranks = []
    for item_id, text in set(queries):
        scored = []
        for doc_id, own in counted:
            damping = 12 * (75 + 25 * own.total() * filled // max(all_terms, 1))
            score = sum(n * math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + damping)) for term, n in count(text).items() if own[term])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        ranks += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(ranks, key=str)


def test_ranks_equal_a_search_of_all_documents(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCUMENTS", 300)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 20)
    own = random.Random(4)
    rare = [f"{a}{b}" for a in WORDS for b in range(9)]
    docs = [*odd_rows, *((100 + k, " ".join(own.choices(WORDS[:30], k=own.randrange(60)) + own.choices(rare, k=own.randrange(9))))
                         for k in range(1500))]
    docs += [(5000 - k, docs[40][1]) for k in range(60)]  # equal scores in several segments
    queries = [(k, " ".join(own.choices(WORDS[:30], k=9) + own.choices(rare, k=k % 5)).upper()) for k in range(45)]
    queries += [(100, docs[40][1]), (101, None), (102, "of no document"), (103, "one-two ONE, É中"), queries[0]]
    found = ranked_search.rank(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, queries)


def test_extra_columns_and_empty_tables(spark, odd, empty):
    queries = spark.createDataFrame([(1, prose(1, 5), 2, 3)], "item_id long, text string, query long, rank int")
    assert ranked_search.rank(odd, queries).count() > 0
    assert ranked_search.rank(empty, queries).count() == 0
    assert ranked_search.rank(odd, queries.limit(0)).count() == 0
