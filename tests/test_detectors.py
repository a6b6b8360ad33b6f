"""Jobs that train detectors: laws that hold whatever the fit, and plain versions of the metrics."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowlens.operators import clustering as clu
from flowlens.operators import metrics as met
from flowlens.plans import capture, capture_models, models
from flowlens.plans.common import prepared_modelling_rows


def test_ranking_auc_equals_mllib_and_all_pairs(spark):
    draw = random.Random(4)
    rows = [("a", draw.choice([0.0, 1.0]), draw.choice([0.5, 1.0, draw.random()])) for _ in range(3000)]
    rows += [("b", 1.0, 0.3), ("b", 0.0, None), ("b", None, 0.2)]
    frame = spark.createDataFrame(rows, "split string, is_anomaly double, score double")
    for scores_per_task in (1_000_000, 50):
        found = {r.split: r for r in met.ranking_auc(frame, "score", scores_per_task=scores_per_task).collect()}
        a = frame.where("split = 'a'")
        expected = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="is_anomaly", numBins=0).evaluate(a)
        assert found["a"].auc == pytest.approx(expected, abs=1e-9)
        up, down = ([s for _, t, s in rows[:3000] if t == x] for x in (1.0, 0.0))
        pairs = np.subtract.outer(up, down)
        assert found["a"].auc == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean(), abs=1e-9)
        assert (found["b"].n_anomalous, found["b"].n_normal, found["b"].auc) == (1, 0, None)


def test_cosine_silhouette_equals_pairwise_definition(spark):
    draw = np.random.default_rng(6)
    x, c = draw.normal(size=(60, 4)), draw.integers(0, 3, 60)
    frame = spark.createDataFrame([("all", int(k), v.tolist()) for k, v in zip(c, x)], "split string, cluster_id int, v array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    distance, scores = 1 - unit @ unit.T, []
    for i in range(60):
        means = [distance[i, c == k].sum() / max(1, (c == k).sum() - (k == c[i])) for k in range(3)]
        a, b = means[c[i]], min(m for k, m in enumerate(means) if k != c[i])
        scores.append((b - a) / max(a, b))
    found = met.cosine_silhouette(frame.withColumn("features", array_to_vector("v"))).first().silhouette
    assert found == pytest.approx(np.mean(scores), abs=1e-9)


def test_same_model_from_other_input_partitions(spark, sf0001):
    rows = models.featurized(spark, sf0001).rows.select("record_id", "features")
    centres = [np.array(clu.kmeans(5).fit(clu.even_partitions(rows.repartition(n))).clusterCenters()) for n in (1, 7)]
    assert np.allclose(*centres, atol=1e-9)


def test_fits_share_the_dealt_rows(spark):
    """Several fits read the training rows once, and their models are those of separate fits."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def point(i):
        read.add(1)
        return [float(i % 7), float(i % 11), float(i % 13) + 1]

    rows = spark.range(500).select(F.col("id").alias("record_id"), array_to_vector(point("id")).alias("features"))
    candidates = [clu.Candidate("euclidean", k, seed=seed) for k, seed in ((3, 42), (5, 42), (5, 43))]
    fitted = clu.fit_candidates(rows, candidates)
    assert read.value == 500
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    for c, model in zip(candidates, fitted):
        alone = clu.kmeans(c.k, seed=c.seed).fit(clu.even_partitions(rows))
        assert np.allclose(model.clusterCenters(), alone.clusterCenters(), atol=1e-12)


def test_a_cosine_winner_is_refitted_without_zero_rows(spark):
    """Made-up records: the last one is zero in every feature, which cosine k-means does not accept."""
    rows = [(i, float(i % 3), float(i % 2), "x" if i < 8 else None) for i in range(8)] + [(9, 0.0, 0.0, None)]
    frame = spark.createDataFrame(rows, "record_id bigint, a double, b double, c string")
    model = models.fit_chain(frame, ["a", "b"], ["c"], clu.Candidate("cosine", 2))
    assert model.transform(frame).count() == 9


def test_lda_refuses_negative_values_before_fitting(spark, sf0001, monkeypatch):
    plain = models.prepared_modelling_rows

    def negative(*args, **kwargs):
        rows, dictionary = plain(*args, **kwargs)
        return rows.withColumn("bytes_in", F.lit(-1.0)), dictionary

    monkeypatch.setattr(models, "prepared_modelling_rows", negative)
    monkeypatch.setattr(models.fe, "fit_featurizer", lambda *a: pytest.fail("fitted"))
    with pytest.raises(ValueError, match="non-negative"):
        models.lda_topics(spark, sf0001)


def test_capture_jobs(spark, odd):
    records = capture.ingest_capture_files(spark, odd)
    labelled = records.where("label <> ''").drop("file_id", "line_no")
    card = capture_models.train_from_capture_files(spark, odd)
    first = card.collect()
    assert len(first) == 8 and sum(r.n_rows for r in first) == 4 * labelled.count()
    again = capture_models.train_from_capture_files(spark, odd).collect()
    value = lambda rows: {(r.split, r.metric): r.value if r.value is None else round(r.value, 9) for r in rows}
    assert value(first) == value(again)

    split = capture_models.store_keyless_split(spark, odd)
    assert split.drop("split").exceptAll(labelled).isEmpty() and split.count() == labelled.count()
    assert split.exceptAll(capture_models.store_keyless_split(spark, odd)).isEmpty()
    for r in split.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("test")).collect():
        assert abs(r.test - r.n / 10) <= 2 * math.sqrt(r.n) + 2

    files = capture_models.triage_capture_files(spark, odd).collect()
    alerts = capture_models.alerts(spark, odd).count()
    assert sum(r.n_records for r in files) == records.count() and sum(r.n_flagged for r in files) == alerts > 0
    assert len({r.file_name for r in files}) == len(files)
    assert sorted(capture_models.triage_capture_files(spark, odd).collect()) == sorted(files)
    assert capture_models.alerts(spark, odd).count() == alerts


def test_adjusted_rand_index_equals_pair_counts():
    draw = random.Random(3)
    x, y = ([draw.randrange(4) for _ in range(80)] for _ in range(2))
    y = [a if draw.random() < 0.6 else b for a, b in zip(x, y)]
    pairs = [(x[i] == x[j], y[i] == y[j]) for i in range(80) for j in range(i)]
    both, one, other = (sum(map(f, pairs)) for f in (all, lambda p: p[0], lambda p: p[1]))
    expected = one * other / len(pairs)
    found = met.adjusted_rand_index([(*k, n) for k, n in Counter(zip(x, y)).items()])
    assert found == pytest.approx((both - expected) / ((one + other) / 2 - expected))
    assert met.adjusted_rand_index([(0, 5, 3), (1, 2, 4)]) == 1.0
    assert met.adjusted_rand_index([(0, 0, 1)]) == 1.0
    assert met.adjusted_rand_index([]) is None
