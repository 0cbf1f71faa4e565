"""Targets, sampling, placement and URL rules against plain Python."""

import re

import pytest

from playstats.llm import url_filter
from playstats.llm.mixing import mix
from playstats.llm.sharding import lookup_table, with_shard
from playstats.llm.url_filter import Rule, judge_urls

from pyspark.sql import functions as F


def targets(sizes, weights):
    """Share the sum by weight; stop at three times a source's size; share the excess again."""
    left, goal, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if 3 * sizes[i] < level * weights[i]}
        for i in full or open_:
            goal[i] = 3.0 * sizes[i] if full else level * weights[i]
            left -= goal[i]
        open_ -= full or open_
    return goal


def test_mix_meets_the_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{i % 5}" if i % 5 else None) for i in range(400)]
    rows += [(i, "tiny source", "a") for i in range(400, 403)] + [(None, None, "a"), (1, "", "b"), (1, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    found = mix(docs).collect()
    assert len(found) == len(rows)
    names = ["a", "b", "s1", "s2", "s3", "s4", None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in names]
    for name, size, goal in zip(names, sizes, targets(sizes, [5, 2, 1, 5, 2, 1, 5]), strict=True):
        own = [r for r in found if r["source"] == name]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(goal)
        assert sum(r["taken"] for r in own) == pytest.approx(goal, rel=0.02)
        assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3 for r in own)
    assert sorted(map(str, found)) == sorted(map(str, mix(docs).collect()))
    assert mix(docs.where("false")).count() == 0


def test_shards_share_the_slots_and_keep_them():
    names = [f"s{i}" for i in range(10)]
    table, fewer = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    counts = [table.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.2 * len(table)


def test_equal_keys_share_a_shard(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "x"), (2, None)], "doc_id long, shard string")
    rows = with_shard(docs, F.col("doc_id"), 7).collect()
    assert len(rows) == 4 and rows[0]["shard"] == rows[1]["shard"]
    assert all(0 <= r["shard"] < 7 for r in rows)
    assert with_shard(docs.where("false"), F.col("doc_id")).count() == 0


@pytest.mark.parametrize("block", [url_filter.BLOCK, 2])
def test_url_rules(spark, monkeypatch, block):
    monkeypatch.setattr(url_filter, "BLOCK", block)
    rules = [
        Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
        Rule("com/fr/", "allow"), Rule("com/", "block"),
    ]
    urls = [
        None, "", "no scheme", "http://", "https://A.Example.ORG/es/x?q=/", "http://example.org/es",
        "http://example.org/en/17", "http://example.org/EN/17", "http://notorg/", "http://x.org?/", "http://x.org",
        "http://b.com/fr/#a", "http://com/fr/", "ftp://b.com/fr", "http://a.net/casino/1", "http://x.org/casino/",
    ]
    found = judge_urls(
        spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string"),
        rules, [Rule("*/casino/", "block")],
    ).collect()
    for url, row in zip(urls, found, strict=True):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = host.lower()
        fits = [
            r for r in rules
            for h, _, p in [r.pattern.partition("/")]
            if ("." + host).endswith("." + h) and path.startswith("/" + p)
        ]
        best = max(fits, key=lambda r: len(r.pattern), default=None)
        other = "block" if "/casino/" in path else "allow"
        assert (row["host"], row["path"]) == (host, path)
        assert row["rule"] == (best and best.pattern)
        assert row["verdict"] == (best.verdict if best else other)
