"""Operators on small hand-made rows: labels, draws, distances, metrics and snapshots."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.functions.hashing import unit_draw
from flowlens.functions.labels import clean_label
from flowlens.functions.vectors import argmax_position, nearest_center, nearest_kernel
from flowlens.operators import labels as lab
from flowlens.operators import metrics as met
from flowlens.operators import records as rec
from flowlens.operators import splits as sp
from flowlens.sources.snapshots import SnapshotTable


def test_clean_label_strips_outer_dots_only(spark):
    df = spark.createDataFrame([("..a.b..",), ("normal.",), ("...",), (None,), (" x. ",)], "label string")
    got = [r[0] for r in df.select(clean_label("label")).collect()]
    assert got == ["a.b", "normal", "", None, " x. "]
    twice = [r[0] for r in df.select(clean_label(clean_label("label"))).collect()]
    assert twice == got


def test_unit_draw_depends_only_on_key(spark):
    df = spark.createDataFrame([(i,) for i in range(200)], "record_id long")
    a = {r.record_id: r.d for r in df.select("record_id", unit_draw("record_id", 42).alias("d")).collect()}
    b = {r.record_id: r.d for r in df.repartition(7).select("record_id", unit_draw("record_id", 42).alias("d")).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())
    import hashlib
    expected = int(hashlib.md5(b"42:17").hexdigest()[:8], 16) / 2 ** 32
    assert a[17] == pytest.approx(expected, abs=0)


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "record_id long")
    out = sp.random_split(df).toPandas()
    assert len(out) == 1000 and set(out["split"]) == {"train", "test"}
    assert ((out["draw"] >= 0.9) == (out["split"] == "test")).all()


def test_stratified_split_uses_per_label_fraction(spark):
    df = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(2000)], "record_id long, label string")
    out = sp.stratified_split(df, fractions={"a": 0.5}, train_fraction=1.0).toPandas()
    assert (out[out["label"] == "b"]["split"] == "train").all()
    share = (out[out["label"] == "a"]["split"] == "test").mean()
    assert 0.4 < share < 0.6


def test_dictionary_orders_normal_first_then_count_then_label():
    rows = lab.dictionary_rows([("zeta", 5), ("alpha", 5), ("normal", 1), ("beta", 9)])
    assert rows == [("normal", 0.0), ("beta", 1.0), ("alpha", 2.0), ("zeta", 3.0)]
    with pytest.raises(ValueError, match="normal"):
        lab.dictionary_rows([("a", 1)])


def test_dictionary_extension_keeps_keys():
    first = lab.dictionary_rows([("normal", 3), ("a", 2)])
    second = lab.extend_dictionary(first, [("normal", 3), ("a", 2), ("c", 1), ("b", 1), ("d", 7)])
    assert second == [("normal", 0.0), ("a", 1.0), ("d", 2.0), ("b", 3.0), ("c", 4.0)]
    assert lab.extend_dictionary(second, [("d", 1)]) == second


def test_current_records_keeps_latest_delivery(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (1, 3, "new"), (2, 1, "only")],
                               "record_id long, ingest_ts long, label string")
    got = {r.record_id: r.label for r in rec.current_records(df).collect()}
    assert got == {1: "new", 2: "only"}


def test_merge_is_order_and_repeat_independent(spark):
    schema = "record_id long, ingest_ts long, label string"
    a = spark.createDataFrame([(1, 1, "x"), (2, 5, "y")], schema)
    b = spark.createDataFrame([(1, 4, "x2"), (2, 2, "y-old")], schema)
    ab = rec.merge_latest(rec.merge_latest(None, a), b)
    ba = rec.merge_latest(rec.merge_latest(None, b), a)
    abb = rec.merge_latest(ab, b)
    as_set = lambda df: sorted(tuple(r) for r in df.collect())
    assert as_set(ab) == as_set(ba) == as_set(abb) == [(1, 4, "x2"), (2, 5, "y")]


def test_nearest_kernel_ties_go_to_lowest_id():
    centres = np.array([[0.0, 0.0], [2.0, 0.0], [1.0, 5.0]])
    ids = np.array([3, 7, 9], dtype=np.int32)
    cid, dist = nearest_kernel(centres, ids)(np.array([[1.0, 0.0], [2.0, 0.1], [1.0, 4.0]]))
    assert list(cid) == [3, 7, 9]
    assert dist == pytest.approx([1.0, 0.01, 1.0])


def test_nearest_center_column(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.1)], "a double, b double")
    out = df.select(nearest_center(["a", "b"], [(7, [2.0, 0.0]), (3, [0.0, 0.0])]).alias("n")).collect()
    assert [(r.n.cluster_id, round(r.n.distance, 9)) for r in out] == [(3, 1.0), (7, 0.01)]


def test_argmax_first_on_ties(spark):
    df = spark.createDataFrame([([0.1, 0.4, 0.4],), ([0.0, 0.0],)], "v array<double>")
    assert [r[0] for r in df.select(argmax_position("v")).collect()] == [1, 0]


def _hand_rows(spark):
    pairs = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] + [(1.0, 1.0)] * 2 + [(1.0, 0.0)] + [(2.0, 1.0)] * 3
    return spark.createDataFrame([("s", t, p) for t, p in pairs], "split string, label double, prediction double")


def test_weighted_f1_hand_case(spark):
    out = met.weighted_f1(_hand_rows(spark)).collect()[0]
    assert out.f1 == pytest.approx(0.527778, abs=1e-6)


def test_binary_metrics_hand_case(spark):
    df = _hand_rows(spark).select("split", (F.col("label") > 0).cast("double").alias("is_anomaly"),
                                  (F.col("prediction") > 0).cast("double").alias("flag"))
    assert met.roc_auc(df).collect()[0].auc == pytest.approx(0.833333, abs=1e-6)
    assert met.weighted_f1(df, "flag", "is_anomaly").collect()[0].f1 == pytest.approx(0.833333, abs=1e-6)
    one_class = df.where("is_anomaly = 1")
    assert met.roc_auc(one_class).collect()[0].auc is None


def test_snapshot_table_skips_committed_batches(spark):
    table = SnapshotTable(spark, os.path.join(tempfile.mkdtemp(prefix="snap-"), "t"))
    assert table.read() is None
    table.commit(spark.createDataFrame([(1,)], "x int"), "b1")
    table.commit(spark.createDataFrame([(2,)], "x int"), "b2")
    assert table.committed_batches() == {"b1", "b2"}
    assert [r.x for r in table.read().collect()] == [2]


def test_saved_model_scores_like_the_fitted_one(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import array_to_vector
    from flowlens.operators.clustering import kmeans, score_with_saved_model
    from flowlens.sources.snapshots import save_model
    pts = [([0.0, 0.0],), ([0.1, 0.2],), ([5.0, 5.0],), ([5.2, 4.9],), ([9.0, 0.0],), ([9.1, 0.3],)]
    df = spark.createDataFrame(pts, "f array<double>").select(array_to_vector("f").alias("features"))
    model = Pipeline(stages=[kmeans(3)]).fit(df)
    folder = os.path.join(tempfile.mkdtemp(prefix="models-"), "km")
    save_model(spark, folder, model)
    save_model(spark, folder, model)
    before = [r.cluster_id for r in model.transform(df).collect()]
    after = [r.cluster_id for r in score_with_saved_model(df, folder).collect()]
    assert before == after and len(set(before)) == 3


def test_current_records_deals_rows_before_sorting_them(spark, sf0001):
    from flowlens.operators.records import current_records
    current = current_records(spark.read.parquet(f"{sf0001}/conn_records.parquet"))
    plan = current._jdf.queryExecution().executedPlan().toString()
    dealt = plan[plan.index("Exchange hashpartitioning(record_id"):]
    assert "Sort" not in dealt and "WindowGroupLimit" not in dealt
