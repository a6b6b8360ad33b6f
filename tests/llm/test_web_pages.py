"""Web pages: text that must not get lost, and URL rules against a plain count of all word combinations."""

from __future__ import annotations

import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import quality_classifier, url_filters
from flowlens.llm.html_text import visible_text


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>x</title><p>Hello", "Hello"),
    ("<head><meta charset=utf-8>Hello <b>you</b>", "Hello you"),
    ("<head><style>p {}</style><link rel=x></head><body>Hello", "Hello"),
    ("a <svg><title>t</title><defs><text>no</text></defs><text>label</text></svg>", "a label"),
    ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"),
    ("<div style='visibility:hidden'>no <span style='visibility: visible'>yes</span> no</div>", "yes"),
    ("<div style='display:none'>no <span style='visibility: visible'>no</span></div>b", "b"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "a  b  c\n   d  e\nf  g  h"),
    ("<table><tr><td>a<td rowspan=0>b<tr><td>c<td>d<tr><td>e<td>f</table>", "a  b\nc     d\ne     f"),
])
def test_visible_text(page, text):
    assert visible_text(page) == text


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert visible_text("<div>" * 100_000 + "deep") == "deep"
    assert time.process_time() - start < 30


def test_mined_url_rules_equal_a_plain_count(spark):
    """Made-up examples: "a" and "b" always stand together, "c" and "d" do not."""
    draw = np.random.default_rng(8)
    rows = []
    for i in range(400):
        words = [w for w, share in (("c", 0.5), ("d", 0.3), ("e", 0.1)) if draw.random() < share]
        words += ["a", "b"] if draw.random() < 0.4 else []
        verdict = "block" if ("a" in words and "c" in words) != (draw.random() < 0.05) else "allow"
        rows.append((i, words, verdict if i % 4 else None))
    frame = spark.createDataFrame(rows, "page_id bigint, words array<string>, verdict string")
    found, item_of = url_filters.mine_rules(frame, 0.05, 0.8)
    assert item_of["a"] == item_of["b"] == "a" and item_of["c"] == "c"
    examples = [({item_of[w] for w in words if w in item_of}, v) for _, words, v in rows if v]
    examples = [e for e in examples if e[0]]
    counts = defaultdict(lambda: defaultdict(int))
    for items, verdict in examples:
        for size in range(1, len(items) + 1):
            for some in combinations(sorted(items), size):
                counts[frozenset(some)][verdict] += 1
    sure = {(items, v): n / sum(by.values()) for items, by in counts.items() for v, n in by.items()
            if n >= 0.05 * len(examples) and n / sum(by.values()) >= 0.8}
    expected = {k: c for k, c in sure.items() if not any(
        sure.get((frozenset(s), k[1]), 0) >= c for n in range(1, len(k[0])) for s in combinations(k[0], n))}
    assert {(items, v): pytest.approx(c) for items, v, c in found} == expected


def test_many_shared_url_words_end(spark):
    path = "/".join(f"w{k}" for k in range(40))
    urls = [f"http://x{i % 9}.net/es/{path}/{i}" for i in range(300)] + [f"http://y.org/{path}/{i}" for i in range(50)]
    found = url_filters.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"))
    assert {r.verdict for r in found.where(F.col("rule").isNull()).collect()} == {"block"}


def test_quality_classifier_with_one_trusted_text():
    draw = np.random.default_rng(1)
    weights, intercept, prior = quality_classifier.fit_positive_unlabelled(draw.random((1, 5)), draw.random((9, 5)))
    assert np.isfinite(weights).all() and np.isfinite(intercept) and prior == quality_classifier.UNKNOWN_PRIOR
