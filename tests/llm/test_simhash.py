from __future__ import annotations

import random
import re

import xxhash

from tablegate.llm import simhash
from tests.llm.conftest import prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links: list[tuple[int, int]], members: list[int]) -> list[list[int]]:
    group = {m: m for m in members}
    for a, b in links:
        old, new = group[a], group[b]
        group = {m: new if g == old else g for m, g in group.items()}
    return sorted(sorted(m for m in members if group[m] == g) for g in set(group.values()))


def test_balls_meet_for_all_fingerprints_within_the_radius_and_no_others(spark):
    own = random.Random(5)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        value = own.getrandbits(64)
        for changes in range(6):
            values.add(value)
            for bit in own.sample(range(64), changes):
                value ^= 1 << bit
    values = sorted(values)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long")).collect()
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in found]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    near = [(a, b) for k, a in enumerate(values) for b in values[:k] if (a ^ b).bit_count() <= 3]
    assert groups(links, values) == groups(near, values)


def test_documents_equal_a_comparison_of_all_pairs(spark, odd_rows):
    rows, own = list(odd_rows), random.Random(6)
    for base in range(20):
        words = prose(300 + base, 400).split()
        for copy in range(5):
            rows.append((100 * base + 100 + copy, " ".join(words)))
            words[own.randrange(400)] = f"new{copy}"
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64, str(r["component_id"])) for r in found) == sorted(
        (str(doc_id), p, str(first[g])) for (doc_id, _), p, g in zip(rows, prints, group))
    assert len(set(group)) < len(set(prints))


def test_extra_columns_and_an_empty_table(odd, empty):
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.near_duplicates(empty).count() == 0
