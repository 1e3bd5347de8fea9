from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from tablegate.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, others=()):
    """Nodes by listing every conversation under each of its beginnings."""
    turns = defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    whole = {c: tuple((role, text) for _, role, text in sorted(own)) for c, own in turns.items()}
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, own in sorted(whole.items()):
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]] += 1
    nodes = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in own if whole[c] == node)
        nodes.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node],
                      sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


def conversations(seed: int):
    """Invented chats in which few different turns occur, so that many begin alike."""
    own = random.Random(seed)
    texts = ["hello there", "", "tell me more\x0bplease", "no break", None, "yes"]
    return [(c * 5000, turn if turn != 2 else None, own.choice(["user", "assistant", None]) if turn else "user", own.choice(texts[:3 if turn < 3 else 6]))
            for c in range(60) for turn in range(own.randrange(1, 7))]


def test_nodes_equal_a_brute_force_version(spark):
    rows = conversations(1)
    rows += [(1, turn, role, text) for c, turn, role, text in rows if c == 5000] + [(None, 1, "user", "of no conversation")] * 3
    rows += rows[:9]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(5,), (None,), (5000,)], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, [5])


def test_a_long_conversation_spans_several_tasks(spark):
    rows = [(c, turn, "user", f"turn {turn % 7}" if turn < 300 * c else f"own {c}") for c in (1, 2, 3) for turn in range(700)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small ranges would be put together again
    try:
        found = sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == brute_force(rows)


def test_extra_columns_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, 1, "user", "a b", 1, 2, 3)], f"{SCHEMA}, position long, range int, words long")
    assert sorted(r["depth"] for r in prefix_trie(rows).collect()) == [0, 1]
    assert prefix_trie(rows.limit(0)).count() == 0
