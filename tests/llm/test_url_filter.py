"""Verdicts on URLs against a plain check of every rule."""

from __future__ import annotations

import random

import pytest

from tiltwatch.llm.jobs import URL_RULES
from tiltwatch.llm.url_filter import judge_urls

RULES = [*URL_RULES, ("a.b.example.org", "/x/y/", "block"), ("org", "/", "allow"), ("example.org", "/x/", "block"), ("org", "/x/", "block")]


def expected(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[3] if fits else None, max(fits)[4] if fits else "allow"


def test_verdicts_equal_plain_check(spark):
    rng = random.Random(2)
    hosts = ["example.net", "EXAMPLE.com", "m.example.org", "a.b.example.org", "org", "net", "badnet", "x.net.", "", "Ünet.net", "u@example.net:80"]
    paths = ["", "/", "/en", "/en/", "/fr/1", "/de/a/b/c/d/", "/x/y/z", "//en/", "/x\ny/", "?q=/en/", "#/de/", "/de/?a://b"]
    urls = [rng.choice(["http", "", "x:y"]) + "://" + h + p for h in hosts for p in paths] + [None, "", "example.net/en/", "http:/x", "a://b://net/"]
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(urls * 2)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls) * 2
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {n: expected(u, RULES) for n, u in enumerate(urls * 2)}


def test_no_rules_no_pages_and_wrong_rules(spark):
    kinds = "host string, path string, verdict string"
    none = spark.createDataFrame([], kinds)
    page = spark.createDataFrame([("http://a.net/b",)], "url string")
    assert [(r.rule, r.verdict) for r in judge_urls(page, none).collect()] == [(None, "allow")]
    assert judge_urls(page.limit(0), spark.createDataFrame(RULES, kinds)).collect() == []
    with pytest.raises(ValueError):
        judge_urls(page, spark.createDataFrame([("a", "/b", "block")], kinds))
