from __future__ import annotations

import zlib
from collections import defaultdict

from tablegate.llm import shards, url_rules
from tests.llm.conftest import prose


def test_shards_are_near_equal_and_slots_gapless_though_a_third_is_one_text(spark):
    rows = [(k, prose(1, 30) if k % 3 == 0 else prose(k, 5 + k % 90)) for k in range(3000)]
    found = shards.shard(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = defaultdict(list)
    for r in found:
        text = rows[r["doc_id"]][1].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        held[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in own) for own in held.values()]
    assert sorted(held) == list(range(8)) and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in held.values())


def test_shards_are_near_equal_though_half_the_rows_are_one_repeated_row(spark):
    rows = [(1, prose(1, 30))] * 4000 + [(k, prose(k % 50, 5 + k % 90)) for k in range(4000)]
    found = shards.shard(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sizes = [sum(r["size"] for r in found if r["shard"] == k) for k in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    assert len({(r["shard"], r["slot"]) for r in found}) == len(found) == 8000


def test_odd_and_empty_corpora_are_sharded(odd, empty):
    found = shards.shard(odd).collect()
    assert len(found) == odd.count() and len({(r["shard"], r["slot"]) for r in found}) == len(found)
    assert shards.shard(empty).count() == 0


def test_the_longest_fitting_rule_judges_a_url(spark):
    urls = {"http://WWW.Example.COM/en/x?y#z": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
            "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "x://b.net/fr/1": ("b.net", "/fr/1", "net/fr/", "block"), "x://net?q=/es/": ("net", "", None, None),
            "a://b://c/d": ("b:", "//c/d", None, None), "no url": ("", "", None, None), None: ("", "", None, None)}
    rows = list(enumerate(urls)) + [(0, next(iter(urls)))]
    found = url_rules.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = urls[rows[r["page_id"]][1]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")


def test_templates_spread_a_hosts_blocked_branch_only(spark):
    urls = [f"http://a.net/es/{k}" for k in range(40)] + [f"http://a.net/en/{k}" for k in range(60)] + ["http://a.net/es"]
    found = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    verdicts = {r["page_id"]: r["verdict"] for r in found}
    assert verdicts[100] == "block" and {verdicts[k] for k in range(40, 100)} == {"allow"}
    assert url_rules.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
