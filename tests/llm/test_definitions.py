"""Mixing targets, URL verdicts and small operators against their definitions, on rows made up
for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import chat, language_id, mixing, url_filter


def water_level(sizes: dict, share=1.5, most=2.0) -> dict:
    """Targets by handing the excess of capped sources on, round after round."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        open_ones = [s for s in order if s not in capped]
        rest = share * sum(sizes.values()) - sum(capped.values())
        total = sum(weights[s] for s in open_ones)
        targets = {s: rest * weights[s] / total for s in open_ones}
        over = {s: most * sizes[s] for s in open_ones if targets[s] > most * sizes[s]}
        if not over:
            return capped | targets
        capped |= over


@pytest.mark.parametrize("seed", range(3))
def test_mixing_targets(spark, seed):
    draw = random.Random(seed)
    sources = ["b", "a", "Z", "é", None, "c"][: 3 + seed]
    rows = [(i, "w " * draw.randint(0, 40), None, draw.choice(sources * 2 + sources[:1] * 8)) for i in range(300)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    source_of, sizes = {r[0]: r[3] for r in rows}, {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want, taken = water_level(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        assert r.target == pytest.approx(want[source_of[r.doc_id]]) and r.taken <= 2 * r.size
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_longest_fitting_rule(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    hosts = ["example.com", "www.example.com", "a.WWW.example.com", "notexample.com", "com", "x.net", "net", "example.org", ""]
    paths = ["", "/", "/en/", "/en/a?b=/fr/", "/EN/", "/es/x#y", "/fr", "/fr/?q"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + ["no scheme", "", None, "://x.net/es/"]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        end = next((k for k, c in enumerate(rest) if c in "/?#"), len(rest))
        host = rest[:end].lower()
        path = rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert rule is None or got[i].verdict == rules[rule]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert language_id.detect_languages(docs, F.lit(False)).collect() == []
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
    assert chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
