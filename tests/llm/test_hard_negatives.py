"""Hard negatives against a plain version that looks at every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import hard_negatives as hn
from flowlens.llm.storage import table

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def by_pairs(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    out = set()
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fitting, 1)}
    return out


def test_product_equals_numpy():
    random = np.random.default_rng(3)
    for shape in ((1, 1, 1), (33, 64, 70), (130, 65, 99)):
        a = random.integers(-2**28, 2**28, shape[:2])
        b = random.integers(-2**28, 2**28, shape[1:])
        assert (hn.product(a, b) == a @ b).all()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_embeddings(spark, request, which):
    root = request.getfixturevalue(which)
    rows = []
    for r in table(spark, root, "embeddings").collect():
        usable = r.label is not None and r.embedding is not None and all(
            x is not None and math.isfinite(x) for x in r.embedding)
        if usable:
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, [math.floor(256 * x) for x in r.embedding]))
    found = [tuple(r) for r in hn.embedding_hard_negatives(spark, root).select(COLUMNS).collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == by_pairs(rows, lambda i: i % 100 == 0)


def test_many_tiles_ties_and_odd_rows(spark, monkeypatch):
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(0, 3)), random.integers(-2, 4, 3).tolist()) for i in range(12_000)]
    few = [r for r in rows if r[0] % 4000 == 0 or r[0] % 10 == 3]
    odd = [(None, 1, [1, 1, 1]), (5, None, [1, 1, 1]), (6, 1, None), (8, 1, [1, None, 1])]
    frame = spark.createDataFrame(few + odd + few[:7], "id bigint, label int, vector array<bigint>").repartition(3)
    monkeypatch.setattr(hn, "ANCHOR_TILES", 1)
    found = hn.hard_negatives(frame.withColumn("rank", F.lit("x")), F.col("id") % 4000 == 0)
    assert {tuple(r) for r in found.select(COLUMNS).collect()} == by_pairs(few, lambda i: i % 4000 == 0)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "id bigint, label int, vector array<bigint>")
    assert hn.hard_negatives(frame, F.col("id") % 2 == 0).count() == 0
