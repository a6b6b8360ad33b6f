"""Featuriser checked against a brute-force pandas version; model jobs checked by invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from flowlens.plans import models
from flowlens.plans.feed import CURRENT_RECORDS_SQL
from flowlens.plans.saved_model import NOT_NULL_SQL
from flowlens.plans.splits import MODELLING_SQL
from oracle import assert_same, duck

CATEGORICAL = models.CATEGORICAL_SQL_COLUMNS
NUMERIC = models.NUMERIC_SQL_COLUMNS


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_categories_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(models.index_categories(spark, root), duck(root, models.INDEX_CATEGORIES_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_numeric_feature_stats_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(models.numeric_feature_stats(spark, root), duck(root, models.NUMERIC_FEATURE_STATS_SQL))


def _brute_force_features(root: str) -> pd.DataFrame:
    """Index, one-hot, assemble and scale with pandas over the modelling rows."""
    rows = duck(root, f"WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL} SELECT * FROM ms")
    train = rows[rows["split"] == "train"]
    blocks = []
    for c in CATEGORICAL:
        counts = train[c].dropna().value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], [ord(ch) for ch in v]))
        index = {v: i for i, v in enumerate(order)}
        idx = rows[c].map(lambda v: index.get(v, len(order)) if isinstance(v, str) else len(order))
        block = np.zeros((len(rows), len(order)))
        hit = idx.to_numpy() < len(order)
        block[np.arange(len(rows))[hit], idx.to_numpy()[hit]] = 1.0
        blocks.append(block)
    raw = np.hstack([rows[NUMERIC].to_numpy(dtype=float), *blocks])
    sd = raw[(rows["split"] == "train").to_numpy()].std(axis=0, ddof=1)
    scaled = np.where(sd > 0, raw / np.where(sd > 0, sd, 1.0), 0.0)
    return pd.DataFrame({"record_id": rows["record_id"], "encoded": list(np.hstack(blocks)),
                         "raw_features": list(raw), "features": list(scaled)})


@pytest.fixture(scope="module")
def expected_features(sf001):
    return _brute_force_features(sf001).set_index("record_id")


@pytest.mark.parametrize("job,column", [(models.one_hot_encode, "encoded"),
                                        (models.assemble_features, "raw_features"),
                                        (models.scale_features, "features"),
                                        (models.featurize_records, "features")])
def test_featuriser_matches_brute_force(spark, sf001, expected_features, job, column):
    got = job(spark, sf001).select("record_id", column).toPandas().set_index("record_id")
    assert len(got) == len(expected_features)
    joined = got.join(expected_features[[column]], rsuffix="_exp")
    a = np.vstack(joined[column].to_numpy())
    b = np.vstack(joined[f"{column}_exp"].to_numpy())
    assert a.shape == b.shape
    assert np.allclose(a, b, rtol=1e-9, atol=1e-9)


def _pairwise_silhouette(x: np.ndarray, labels: np.ndarray) -> float | None:
    ids = np.unique(labels)
    if len(ids) < 2:
        return None
    sq = (x * x).sum(axis=1)
    d = np.maximum(sq[:, None] + sq[None, :] - 2 * x @ x.T, 0.0)
    scores = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in ids if c != labels[i])
        scores[i] = 0.0 if a == b else (b - a) / max(a, b)
    return float(scores.mean())


def test_silhouette_matches_pairwise_definition(spark, sf0001):
    fs = models.featurized(spark, sf0001)
    assigned = models._saved_assignment(spark, sf0001, fs).select("split", "cluster_id", "features")
    got = {r.split: r.silhouette for r in models.met.silhouette(assigned).collect()}
    pdf = assigned.toPandas()
    for split, part in pdf.groupby("split"):
        x = np.vstack([v.toArray() for v in part["features"]])
        expected = _pairwise_silhouette(x, part["cluster_id"].to_numpy())
        assert got[split] == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_silhouette_hand_case(spark):
    from flowlens.operators.metrics import silhouette
    rows = [(0, [0.0, 1.0]), (0, [1.0, 1.0]), (0, [1.0, 2.0]), (1, [8.0, 8.0]), (1, [9.0, 7.0]), (2, [20.0, 1.0])]
    df = spark.createDataFrame([("all", c, f) for c, f in rows], "split string, cluster_id int, features array<double>")
    assert silhouette(df).collect()[0].silhouette == pytest.approx(0.819956, abs=1e-6)
    one = spark.createDataFrame([("all", 0, [0.0, 1.0]), ("all", 0, [2.0, 1.0])],
                                "split string, cluster_id int, features array<double>")
    assert silhouette(one).collect()[0].silhouette is None


def test_kmeans_fit_invariants(spark, sf0001):
    fs = models.featurized(spark, sf0001)
    out = models.kmeans_fit(spark, sf0001).toPandas()
    train = fs.rows.where("split = 'train'").select("record_id", "features").toPandas()
    assert out["n_train"].sum() == len(train)
    assert 1 <= len(out) <= 23
    centres = np.vstack(out["center"].to_numpy())
    assert len({tuple(c) for c in centres}) == len(centres)
    x = np.vstack([v.toArray() for v in train.sort_values("record_id")["features"]])
    wcss = ((x[:, None, :] - centres[None]) ** 2).sum(-1).min(1).sum()
    naive = x[:23]
    naive_wcss = ((x[:, None, :] - naive[None]) ** 2).sum(-1).min(1).sum()
    assert wcss <= naive_wcss


def test_kmeans_cosine_counts_nonzero_rows(spark, sf0001):
    out = models.kmeans_cosine(spark, sf0001).toPandas()
    fs = models.featurized(spark, sf0001)
    train = fs.rows.where("split = 'train'").select("features").toPandas()
    nonzero = sum(1 for v in train["features"] if np.any(v.toArray() != 0))
    assert out["n_train"].sum() == nonzero


def test_lda_topics_are_mixtures(spark, sf0001):
    out = models.lda_topics(spark, sf0001).toPandas()
    mix = np.vstack(out["topic_distribution"].to_numpy())
    assert mix.shape[1] == 23
    assert (mix >= 0).all()
    assert np.allclose(mix.sum(axis=1), 1.0, atol=1e-6)
    assert (out["prediction"].to_numpy() == mix.argmax(axis=1)).all()


@pytest.mark.parametrize("job,truth", [(models.mlp_binary, "is_anomaly"), (models.mlp_multiclass, "label_key")])
def test_mlp_beats_majority_class(spark, sf0001, job, truth):
    fs = models.featurized(spark, sf0001)
    rows = fs.rows.select("record_id", "split", truth).toPandas()
    majority = rows[rows["split"] == "train"][truth].mode()[0]
    test = rows[rows["split"] == "test"].set_index("record_id")
    preds = job(spark, sf0001).toPandas().set_index("record_id")
    assert len(preds) == len(test)
    joined = preds.join(test)
    accuracy = (joined["prediction"] == joined[truth]).mean()
    baseline = (test[truth] == majority).mean()
    assert accuracy >= baseline
    assert ((preds["probability"] >= 0) & (preds["probability"] <= 1)).all()


def test_round_trip_scores_identically(spark, sf0001):
    out = models.model_round_trip(spark, sf0001).toPandas()
    assert len(out) > 0
    assert (out["cluster_before"] == out["cluster_after"]).all()


def test_round_trip_fits_the_same_even_partitions_as_the_plain_fit(spark, sf0001):
    trip = models.model_round_trip(spark, sf0001).where("split = 'train'").groupBy("cluster_before").count().toPandas()
    plain = models.kmeans_fit(spark, sf0001).where("n_train > 0").toPandas()
    assert dict(zip(trip["cluster_before"], trip["count"])) == dict(zip(plain["cluster_id"], plain["n_train"]))


def test_tune_picks_the_best_candidate(spark, sf0001):
    out = models.kmeans_tune(spark, sf0001).toPandas()
    assert len(out) == 8
    assert out["is_best"].sum() == 1
    best = out[out["is_best"]].iloc[0]
    assert best["val_silhouette"] == out["val_silhouette"].max()
    assert out[~out["is_best"]]["test_silhouette"].isna().all()


def test_sweep_then_resume_loads_saved_models(spark, sf0001):
    swept = models.kmeans_train_sweep(spark, sf0001).toPandas()
    assert sorted(swept["k"]) == [2, 23, 100, 150]
    assert (swept["n_centres"] <= swept["k"]).all()
    resumed = models.resume_kmeans_sweep(spark, sf0001).toPandas()
    assert (resumed["source"] == "saved").all()
    assert np.allclose(resumed["test_silhouette"], swept["test_silhouette"])

    scored = models.score_by_name(spark, sf0001, "2").toPandas()
    records = duck(sf0001, f"WITH {CURRENT_RECORDS_SQL} SELECT record_id FROM cur WHERE {NOT_NULL_SQL}")
    assert sorted(scored["record_id"]) == sorted(records["record_id"])
    assert scored["cluster_id"].isin([0, 1]).all() and (scored["distance"] >= 0).all()
    with pytest.raises(FileNotFoundError):
        models.score_by_name(spark, sf0001, "7")


def test_model_comparison_has_nineteen_metrics(spark, sf0001):
    out = models.model_comparison(spark, sf0001).toPandas()
    assert len(out) == 19
    assert set(out["model"]) == {"kmeans", "lda", "mlp"}
    card = models.cluster_scorecard(spark, sf0001).toPandas()
    km = out[out["model"] == "kmeans"].merge(card, on=["split", "metric"])
    assert len(km) == 8
    assert np.allclose(km["value_x"].fillna(-9), km["value_y"].fillna(-9))
    mlp = out[out["model"] == "mlp"]
    assert set(mlp["split"]) == {"test"} and len(mlp) == 3


def test_swapped_estimator_gives_a_topic_per_modelling_row(spark, sf0001):
    out = models.refit_with_swapped_estimator(spark, sf0001).toPandas()
    rows = duck(sf0001, f"WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL} SELECT record_id FROM ms")
    assert sorted(out["record_id"]) == sorted(rows["record_id"])
    assert out["topic"].between(0, 22).all()
