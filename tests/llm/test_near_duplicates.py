from __future__ import annotations

import re

from tablegate.llm import near_duplicates
from tests.llm.conftest import prose


def brute_force(rows):
    """Groups by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    return sorted((str(r[0]), len(s), str(ids[g])) for r, s, g in zip(rows, sets, group))


def test_groups_equal_a_comparison_of_all_pairs(spark, odd_rows):
    rows = list(odd_rows)
    for base in range(12):
        words = prose(100 + base, 30 + 5 * base).split()
        rows.append((1000 * base + 100, " ".join(words)))
        for copy in range(1, 12):  # each copy changes one more word than the last, so chains and near misses occur
            words[(copy * 7) % len(words)] = f"new{copy}"
            rows.append((1000 * base + 100 + copy, " ".join(words).upper() if copy == 3 else " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == brute_force(rows)


def test_large_tiles_are_cut_into_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 8)
    words = prose(7, 60).split()
    rows = [(k, " ".join([*words[:k], f"x{k}", *words[k + 1:]])) for k in range(50)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == brute_force(rows)


def test_several_groups_in_a_large_tile_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 8)
    base, rows = prose(8, 80).split(), []
    for k in range(90):  # one large group, and small ones that share most, but not enough, of its words
        words = list(base)
        for at in range(2 if k > 30 else 0):
            words[at * 16 + 8] = f"own{k // 15}"
        rows.append((k, " ".join([*words, f"x{k}"])))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = brute_force(rows)
    assert len({component for _, _, component in expected}) > 2
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == expected


def test_one_document_of_each_group_stays_with_all_columns(odd, empty):
    left = near_duplicates.one_of_each(odd)
    assert left.columns == odd.columns
    ids = sorted(str(r["doc_id"]) for r in left.collect())
    assert ids == sorted(map(str, [1, 3, 4, 5, 6, 7, None, None, 8, 9]))
    assert near_duplicates.one_of_each(empty).count() == 0


def test_rows_repeated_under_one_id_or_without_any_stay_once(spark):
    a, b, c = (prose(k, 60) for k in (21, 22, 23))
    rows = [(1, a)] * 20 + [(1, f"{a} more"), (None, a)] + [(None, b)] * 5 + [(None, f"{b} more"), (2, c), (3, c)]
    left = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"][:60]) for r in left) == sorted([("1", a[:60]), ("2", c[:60]), ("None", b[:60])])


def test_sets_that_agree_in_part_of_their_id_keep_their_link(spark, monkeypatch):
    whole = near_duplicates._set_id
    monkeypatch.setattr(near_duplicates, "_set_id", lambda own: whole(own) & ~0xFFFFF)
    words = prose(31, 80).split()
    rows = [(1, " ".join(words)), (2, " ".join([*words[:79], "other"]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {1}
