"""URL rules against a plain search through all of them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from logflow.llm import url_rules


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, blocks) for h, p, blocks in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, blocks = max(fitting, default=(0, None, False))
    return host, path, rule, "block" if blocks else "allow"


def made_up(seed: int) -> tuple[list, list]:
    r = random.Random(seed)

    def host():
        return ".".join(r.choice(["a", "b", "com", "B", "", "é"]) for _ in range(r.randint(1, 4)))

    urls = [None, "", "a.com/x", "http://", "x://com", "http://a.com/a?u=http://b.com/", "http://com/" + "a/" * 5000]
    urls += ["http://" + host() + "".join(r.choice(["/", "a", "/b", "/a/", "?x", "#"]) for _ in range(r.randint(0, 4))) for _ in range(1500)]
    rules = {(host().lower(), r.choice(["", "/", "/a", "/a/b", "/b/"])): r.random() < 0.5 for _ in range(300)}
    return urls + urls[:50], [(*key, blocks) for key, blocks in rules.items()]


@pytest.mark.parametrize("at_once", [10_000, 60])
def test_urls_get_their_longest_rule(spark, at_once):
    urls, rules = made_up(1)
    pages = spark.createDataFrame([(i, url, "old", "old") for i, url in enumerate(urls)], "i long, url string, rule string, host string")
    table = spark.createDataFrame([*rules, (None, "/", True), ("com", None, True), ("com", "a", True), ("com", "/", None)], "host string, path string, blocks boolean")
    got = sorted((r.i, r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, table, at_once=at_once).collect())
    assert got == [(i, *judged(url, rules)) for i, url in enumerate(urls)]


def test_no_rules_and_no_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "i long, url string")
    rules = spark.createDataFrame([("com", "/", True), ("com", "/", False)], "host string, path string, blocks boolean")
    assert url_rules.judge_urls(pages, rules.limit(0)).first()["verdict"] == "allow"
    assert url_rules.judge_urls(pages, rules).first()["verdict"] == "block"
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_for_all_keys_it_was_built_over():
    r = np.random.default_rng(1)
    keys = np.rec.fromarrays(r.integers(0, 1 << 63, (2, 50_000), dtype=np.uint64), dtype=url_rules.KEY)
    listed, others = keys[:2000], keys[2000:]
    first = url_rules.BloomFilter(listed, 2000 / 50_000, 0)
    cascade = url_rules.Cascade(first, listed, others[first.accepts(others)])
    assert len(cascade.filters) > 2
    assert cascade.contains(keys).tolist() == [True] * 2000 + [False] * 48_000
    assert sum(len(f.words) for f in cascade.filters) < 4000
