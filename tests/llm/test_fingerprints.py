from __future__ import annotations

import hashlib

import numpy as np

from tablegate.llm import fingerprints
from tests.llm.conftest import prose


def test_window_ranks_count_pairs_of_equal_bytes():
    data = np.frombuffer(prose(1, 60).encode(), np.uint8)
    up, down = (fingerprints._powers(x, 1000) for x in (fingerprints._FACTOR, fingerprints._INVERSE))
    ranks, _ = fingerprints._ranked_windows(data, up, down)
    want = [sum(int(data[k + a] == data[k + b]) for b in range(64) for a in range(b)) for k in range(len(data) - 63)]
    assert (ranks >> np.uint64(40)).tolist() == want


def test_a_digest_depends_on_its_text_alone_and_falls_with_the_edit():
    texts = [prose(k, n).encode() for k, n in enumerate((1, 11, 100, 900, 70_000))]
    together = fingerprints.digests(texts)
    assert all((a == fingerprints.digests([text])[0]).all() for a, text in zip(together, texts))
    words = prose(50, 1000).split()
    likes = [fingerprints.likeness(*fingerprints.digests([" ".join(words).encode(), " ".join(words[:n] + prose(60, 1000 - n).split()).encode()]))
             for n in (1000, 900, 500, 0)]
    assert likes[0] == 1.0 and likes == sorted(likes, reverse=True) and likes[-1] < 0.1


def test_each_document_is_edited_with_the_start_of_the_next(spark, odd_rows):
    rows = {doc_id: text for doc_id, text in odd_rows if doc_id is not None}
    found = fingerprints.compare_edits(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    ids = sorted(rows)
    for k, doc_id in enumerate(ids):
        own, after = rows[doc_id] or "", rows[ids[(k + 1) % len(ids)]] or ""
        cut = len(own) // 4
        (row,) = [r for r in found if r["doc_id"] == doc_id]
        assert row["edited_sha256"] == hashlib.sha256((own[:len(own) - cut] + after[:cut]).encode()).hexdigest()
        assert row["n_chars"] == len(own) and 0 <= row["near_next"] <= 1


def test_ids_that_a_double_cannot_tell_apart_keep_their_order(spark):
    rows = {2**60 + k: prose(k, 4) for k in range(400)}
    found = fingerprints.compare_edits(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    for r in found:
        own, after = rows[r["doc_id"]], rows.get(r["doc_id"] + 1, rows[2**60])
        cut = len(own) // 4
        assert r["edited_sha256"] == hashlib.sha256((own[:len(own) - cut] + after[:cut]).encode()).hexdigest()
    assert len(found) == len(rows)


def test_odd_and_empty_corpora(odd, empty):
    assert fingerprints.compare_edits(odd).count() == odd.count()
    assert fingerprints.compare_edits(empty).count() == 0
