from __future__ import annotations

import random

from tablegate.llm import decontaminate
from tests.llm.conftest import WORDS, prose


def test_search_returns_every_item_above_the_threshold():
    own = random.Random(3)
    index = decontaminate.Index([(k, prose(k, own.randint(5, 70)), prose(-k, 4)) for k in range(200)])
    for _ in range(100):
        words = sorted(own.sample(range(1, len(index.numbers) + 1), own.randint(1, len(WORDS) // 2)))
        want: dict[int, float] = {}
        for w in words:
            for item, weight in zip(*index.postings[w]):
                want[item] = want.get(item, 0) + weight
        found = dict(pair for group in range(decontaminate.GROUPS) for pair in index.search(words, group))
        assert {k for k, v in want.items() if v > 1 + 1e-9} <= set(found) <= {k for k, v in want.items() if v > 1 - 1e-9}


def test_documents_with_question_and_answer_are_found_and_others_left(spark, odd, empty):
    names = [f"{a}{b}" for a in WORDS for b in ("q", "w")]
    own = random.Random(9)
    items = [(k, " ".join(own.sample(names, 20)), " ".join(own.sample(names, 8))) for k in range(30)] + [(99, None, ""), (98, "", "?")]
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    docs = spark.createDataFrame(
        [(1, f"{prose(1, 500)} {items[3][1].upper()},\n{items[3][2]}. {prose(2, 90)}"), (2, f"{prose(3, 90)} {items[4][1]}"),
         (3, f"{items[5][2]} {prose(4, 90)}"), (4, f"{items[6][1]} {items[6][2]}"), (5, prose(5, 900))], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, 3), (4, 6)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, benchmark).collect()} == {2, 3, 5}
    left = decontaminate.without_leaks(odd, benchmark)
    assert (left.columns, left.count()) == (odd.columns, odd.count())
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_with_short_questions_or_answers_are_found(spark):
    names = [f"{a}{b}" for a in WORDS for b in ("q", "w")]
    own = random.Random(12)
    items = [(k, " ".join(own.sample(names, 15)), " ".join(own.sample(names, 1 + k % 8))) for k in range(40)]
    items += [(40 + k, " ".join(own.sample(names, 1 + k)), " ".join(own.sample(names, 20))) for k in range(3)]
    docs = [(k, f"{prose(k, 200)} {question} {answer} {prose(-k, 50)}") for k, question, answer in items]
    docs += [(100 + k, f"{prose(k, 50)} {question} {prose(-k, 50)}") for k, question, _ in items[:40]]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in range(len(items))}


def test_splitting_the_benchmark_changes_no_result(spark, monkeypatch):
    own = random.Random(13)
    items = [(k, prose(k, own.randint(5, 40)), prose(-k, own.randint(1, 9))) for k in range(150)] + [(200, None, None), (201, "", "?")]
    docs = []
    for k, question, answer in items[:150]:
        words = f"{question} {answer}".split()
        for at in own.sample(range(len(words)), len(words) * (k % 5) // 10):
            words[at] = own.choice(WORDS)
        docs.append((k, " ".join(words)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    whole = sorted(map(tuple, decontaminate.find_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 40)
    split = sorted(map(tuple, decontaminate.find_leaks(docs, benchmark).collect()))
    assert [r[:2] for r in split] == [r[:2] for r in whole] and 50 < len(whole)
    assert all(abs(a - b) < 1e-6 for x, y in zip(split, whole) for a, b in zip(x[2:], y[2:]))
