from __future__ import annotations

import itertools
import os
import random

import numpy as np

from tablegate.llm import language_id, quality
from tests.llm.conftest import prose


def test_forward_backward_equals_a_sum_over_all_label_sequences():
    own = np.random.default_rng(2)
    evidence, moves = own.normal(size=(3, 5, 3)), own.normal(size=(3, 3))
    marginal, pairs = language_id.forward_backward(evidence, moves)
    want, want_pairs = np.zeros_like(marginal), np.zeros((3, 3))
    for k in range(3):
        paths = list(itertools.product(range(3), repeat=5))
        weights = np.exp([sum(evidence[k, t, p[t]] for t in range(5)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            want[k, range(5), path] += weight
            np.add.at(want_pairs, (path[:-1], path[1:]), weight)
    assert np.allclose(marginal, want) and np.allclose(pairs, want_pairs)


def test_held_out_languages_are_recognised(spark, sf_mid):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language_id.document_languages(spark, sf_mid).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held) > 0


def test_texts_without_letters_have_no_language(spark, odd, empty):
    model = language_id.fit([("xx", "kaban lodor mifel"), ("yy", "wörter über straße"), ("yy", "")])
    found = language_id.label_languages(odd, model).collect()
    assert len(found) == odd.count()
    assert {r["lang_pred"] for r in found if r["doc_id"] in (3, 4, 5)} == {"und"}
    assert {r["lang_pred"] for r in found if r["doc_id"] in (1, 6, 7, 8)} <= {"xx", "yy"}
    assert language_id.in_known_language(odd, model).columns == odd.columns
    assert language_id.fit(language_id.labelled_passages(empty)) is None
    assert {r["lang_pred"] for r in language_id.label_languages(odd, None).collect()} == {"und"}
    assert language_id.in_known_language(odd, None).count() == odd.count()


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "10 ½ ² ①"), (2, "½ mifel")], "doc_id long, text string")
    found = language_id.label_languages(docs, language_id.fit([("xx", "kaban lodor mifel"), ("yy", "über straße")])).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "und", 2: "xx"}


def test_texts_in_no_learned_language_go_however_many_are_learned(spark):
    own, other = prose(1, 400), prose(2, 400).translate(str.maketrans("aeiou", "äëïöü"))
    docs = [(1, prose(3, 40)), (2, f"{prose(4, 20)} {other[:150]}"), (3, "Tämä on suomenkielinen teksti talven säästä ja järvistä"),
            (4, "Это русский текст о погоде и озёрах"), (5, None), (6, "12 34")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    for passages in ([("xx", own), ("xx", other)], [("xx", own), ("yy", other)], [(f"x{k}", own) for k in range(5)] + [("yy", other)]):
        left = language_id.in_known_language(docs, language_id.fit(passages))
        assert sorted(r["doc_id"] for r in left.collect()) == [1, 2]


def test_held_out_quality_is_predicted(spark, sf_mid):
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).collect()}
    held = [r for r in quality.document_quality(spark, sf_mid).collect() if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.93 * len(held) > 0


def test_scores_of_odd_rows_and_of_an_unfitted_model(spark, odd, empty):
    own = random.Random(1)
    words = quality._Words()
    model = quality.fit([(quality.ngrams(" ".join(own.choice(["GOOD", "bad!"][k % 2:]) for _ in range(9)), words), k % 2) for k in range(40)])
    found = quality.score(odd, model).collect()
    assert len(found) == odd.count() and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert {r["score"] for r in quality.score(odd, quality.fit(quality.labelled_ngrams(odd, labels))).collect()} == {0.5}
    assert quality.score(empty, model).count() == 0


def test_copies_of_a_text_are_learned_from_once(spark):
    docs = spark.createDataFrame([(k, "kaban lodor mifel", "xx") for k in range(50)] + [(50, "über straße", "yy")],
                                 "doc_id long, text string, lang string")
    assert language_id.labelled_passages(docs) == [("xx", "kaban lodor mifel"), ("yy", "über straße")]


def test_a_language_of_few_texts_with_many_copies_is_learned(spark):
    texts = [prose(k, 12) for k in range(10)]
    docs = spark.createDataFrame([(k, texts[k % 10], "xx") for k in range(20_000)], "doc_id long, text string, lang string")
    assert language_id.labelled_passages(docs, most=10) == sorted(("xx", text) for text in texts)
