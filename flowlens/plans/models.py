"""Jobs that featurise the modelling rows and train, tune, save and compare models.

The featuriser is fitted once on training rows and the featurised rows are written as a
table in the working folder; every fit reads that table, so iterative training never
replays the dedupe shuffle and a lost executor only costs a re-read of files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.labels import anomaly_truth
from flowlens.operators import baselines as base
from flowlens.operators import clustering as clu
from flowlens.operators import features as fe
from flowlens.operators import metrics as met
from flowlens.operators import profiles as prof
from flowlens.operators.assign import assign_to_centroids
from flowlens.operators.records import scoring_rows
from flowlens.operators.topics import OnlineLDA
from flowlens.plans.common import CENTROIDS, dataset_dir, feed, materialize, prepared_modelling_rows
from flowlens.plans.feed import CURRENT_RECORDS_SQL
from flowlens.plans.saved_model import DETECTION_MODEL, NUMERIC_SQL_COLUMNS, mapping_for
from flowlens.plans.splits import MODELLING_SQL
from flowlens.sources.snapshots import SnapshotTable, current_model_path, save_model
from flowlens.sources.centroids import load_centroids
from flowlens.sources.tables import feature_layout, read_table


@dataclass
class FeatureSet:
    rows: DataFrame            # record_id, split, label, label_key, is_anomaly, numerics, features
    model: PipelineModel       # fitted featuriser
    dictionary: DataFrame      # label, label_key
    numeric: list[str]
    categorical: list[str]
    source: DataFrame          # the same rows before featurising


def require_non_negative(rows: DataFrame, numeric: list[str]) -> None:
    """LDA reads features as word counts. Scaling keeps a sign, so the raw columns tell."""
    if not rows.where(F.least(*numeric) < 0).isEmpty():
        raise ValueError("LDA needs non-negative features; a numeric column holds a negative value")


def featurized(spark: SparkSession, root: str, check: Callable[[DataFrame, list[str]], None] | None = None) -> FeatureSet:
    """Fit the featuriser on training rows and write the featurised modelling rows.

    ``check`` may refuse the rows before anything is fitted.
    """
    layout = feature_layout(feed(spark, root))
    numeric, categorical = list(layout.numeric), list(layout.categorical)
    rows, dictionary = prepared_modelling_rows(spark, root)
    rows = rows.select("record_id", "split", "label", "label_key", *numeric, *categorical)
    if check:
        check(rows, numeric)
    model = fe.fit_featurizer(rows.where(F.col("split") == "train"), numeric, categorical)
    out = (model.transform(rows)
           .withColumn("is_anomaly", anomaly_truth("label"))
           .select("record_id", "split", "label", "label_key", "is_anomaly", *numeric, "features"))
    table = materialize(spark, out, dataset_dir(spark, root, "featurized"))
    return FeatureSet(table, model, dictionary, numeric, categorical, rows)


def save_bundle(spark: SparkSession, folder: str, fs: FeatureSet, model: KMeansModel) -> None:
    """Save a fitted model with its featuriser and label dictionary, so that it scores raw rows."""
    SnapshotTable(spark, f"{folder}/dictionary").commit(fs.dictionary.coalesce(1), "dictionary")
    save_model(spark, f"{folder}/model", PipelineModel(stages=[*fs.model.stages, model]))


def _train(fs: FeatureSet) -> DataFrame:
    return fs.rows.where(F.col("split") == "train")


# ---------------------------------------------------------------- featuriser steps

def _indexed(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], list[str]]:
    layout = feature_layout(feed(spark, root))
    numeric, categorical = list(layout.numeric), list(layout.categorical)
    rows, _ = prepared_modelling_rows(spark, root, with_dictionary=False)
    rows = rows.select("record_id", "split", *numeric, *categorical)
    return rows, numeric, categorical


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per categorical column, its index by descending training frequency (unseen/null last)."""
    rows, _, categorical = _indexed(spark, root)
    model = fe.indexer(categorical).fit(rows.where(F.col("split") == "train"))
    return model.transform(rows).select(
        "record_id", *[F.col(c).cast("int").alias(c) for c in fe.index_columns(categorical)])


def _encoded_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], list[str]]:
    rows, numeric, categorical = _indexed(spark, root)
    train = rows.where(F.col("split") == "train")
    stages = fe.featurizer_stages(numeric, categorical)
    model = Pipeline(stages=stages).fit(train)
    return model.transform(rows), numeric, categorical


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Indicator blocks of the categorical columns, concatenated in column order."""
    out, _, categorical = _encoded_rows(spark, root)
    blocks = [vector_to_array(F.col(c)) for c in fe.block_columns(categorical)]
    return out.select("record_id", F.concat(*blocks).alias("encoded"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns followed by the indicator blocks, as one array per record."""
    out, _, _ = _encoded_rows(spark, root)
    return out.select("record_id", vector_to_array("raw_features").alias("raw_features"))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Every slot divided by its training standard deviation, without centring."""
    out, _, _ = _encoded_rows(spark, root)
    return out.select("record_id", "split", vector_to_array("features").alias("features"))


def featurize_records(spark: SparkSession, root: str) -> DataFrame:
    """Fit the featuriser on train rows, save it with the label dictionary, reload both and
    featurise the modelling rows with the reloaded copy."""
    rows, dictionary = prepared_modelling_rows(spark, root)
    layout = feature_layout(feed(spark, root))
    numeric, categorical = list(layout.numeric), list(layout.categorical)
    model = fe.fit_featurizer(rows.where(F.col("split") == "train"), numeric, categorical)
    folder = dataset_dir(spark, root, "featurizer")
    save_model(spark, f"{folder}/model", model)
    SnapshotTable(spark, f"{folder}/dictionary").commit(dictionary.coalesce(1), "dictionary")
    loaded = PipelineModel.load(current_model_path(spark, f"{folder}/model"))
    loaded_dictionary = SnapshotTable(spark, f"{folder}/dictionary").read()
    unkeyed = rows.drop("label_key")
    keyed = unkeyed.join(F.broadcast(loaded_dictionary), on="label", how="left")
    return loaded.transform(keyed).select("record_id", "split", "label_key",
                                          vector_to_array("features").alias("features"))


def numeric_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each numeric feature over training rows."""
    rows, numeric, _ = _indexed(spark, root)
    return fe.numeric_stats(rows.where(F.col("split") == "train"), numeric)


# ---------------------------------------------------------------- saved-model quality

def _saved_assignment(spark: SparkSession, root: str, fs: FeatureSet, model: str = DETECTION_MODEL) -> DataFrame:
    centres = load_centroids(read_table(spark, root, CENTROIDS), model)
    return assign_to_centroids(fs.rows, fs.numeric, centres)


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of the saved km_k23 clusters in the scaled feature space, per split."""
    fs = featurized(spark, root)
    return met.silhouette(_saved_assignment(spark, root, fs), "features", "cluster_id", "split")


SCORECARD_SCHEMA = T.StructType([T.StructField("split", T.StringType()),
                                 T.StructField("metric", T.StringType()),
                                 T.StructField("value", T.DoubleType())])


def scorecard(assigned_features: DataFrame, flagged: DataFrame, predictions: DataFrame) -> DataFrame:
    """Eight numbers of one clustering: silhouette, auc, f1 and f1_binary per split.

    ``assigned_features`` has split, features, cluster_id; ``flagged`` has split, flag,
    is_anomaly; ``predictions`` has split, prediction, label.
    """
    sil = met.silhouette(assigned_features, "features", "cluster_id", "split").select(
        "split", F.lit("silhouette").alias("metric"), F.col("silhouette").alias("value"))
    auc = met.roc_auc(flagged).select("split", F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    f1 = met.weighted_f1(predictions, "prediction", "label").select(
        "split", F.lit("f1").alias("metric"), F.col("f1").alias("value"))
    f1b = met.weighted_f1(flagged, "flag", "is_anomaly").select(
        "split", F.lit("f1_binary").alias("metric"), F.col("f1").alias("value"))
    return sil.unionByName(auc).unionByName(f1).unionByName(f1b)


def _kmeans_scorecard(spark: SparkSession, root: str, fs: FeatureSet) -> DataFrame:
    assigned = materialize(spark, _saved_assignment(spark, root, fs).drop(*fs.numeric),
                           dataset_dir(spark, root, "scored"))
    mapping = mapping_for(spark, root, assigned, fs.dictionary)
    flagged = prof.flag_by_mapping(assigned, mapping)
    preds = (flagged.join(F.broadcast(mapping.select("cluster_id", "mapped_key")), on="cluster_id", how="left")
             .select("split", F.coalesce(F.col("mapped_key"), F.lit(-1.0)).alias("prediction"),
                     F.col("label_key").alias("label")))
    return scorecard(assigned, flagged, preds)


def write_metrics(spark: SparkSession, root: str, metrics: DataFrame, model_name: str) -> DataFrame:
    """Append the metrics, tagged with the model name and a run id, to the metrics table."""
    rows = metrics.collect()
    table = spark.createDataFrame(rows, metrics.schema).withColumn("model", F.lit(model_name)) \
        .withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("written_at", F.current_timestamp())
    table.coalesce(1).write.mode("append").parquet(dataset_dir(spark, root, "metrics"))
    return spark.createDataFrame(rows, metrics.schema)


def cluster_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The eight quality numbers of the saved km_k23 clustering, also written to the metrics table."""
    fs = featurized(spark, root)
    return write_metrics(spark, root, _kmeans_scorecard(spark, root, fs), DETECTION_MODEL)


# ---------------------------------------------------------------- k-means training

def kmeans_fit(spark: SparkSession, root: str, k: int = 23) -> DataFrame:
    """Euclidean k-means (k=23) on train features; saved together with its featuriser."""
    fs = featurized(spark, root)
    train = _train(fs)
    model = clu.kmeans(k).fit(clu.even_partitions(train))
    save_bundle(spark, dataset_dir(spark, root, "models", f"kmeans_k{k}"), fs, model)
    return clu.centres_table(model, model.transform(train))


def kmeans_cosine(spark: SparkSession, root: str, k: int = 23) -> DataFrame:
    """Cosine k-means (k=23) on the non-zero train feature vectors."""
    fs = featurized(spark, root)
    train = clu.nonzero_rows(_train(fs))
    model = clu.kmeans(k, "cosine").fit(clu.even_partitions(train))
    return clu.centres_table(model, model.transform(train))


SWEEP_KS = (2, 23, 100, 150)
SWEEP_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("distance_measure", T.StringType()),
    T.StructField("max_iter", T.IntegerType()), T.StructField("tol", T.DoubleType()),
    T.StructField("seed", T.LongType()), T.StructField("n_centres", T.IntegerType()),
    T.StructField("test_silhouette", T.DoubleType()), T.StructField("source", T.StringType()),
])


def sweep(spark: SparkSession, root: str, ks, resume: bool = False) -> DataFrame:
    """Fit (or load, to resume) and save k-means for each k, with test silhouette and class profiles."""
    fs = featurized(spark, root)
    train = _train(fs)
    folder = dataset_dir(spark, root, "sweep")
    with clu.dealt_once(train) as dealt:
        return _swept(spark, fs, dealt, folder, ks, resume)


def _swept(spark: SparkSession, fs: FeatureSet, dealt: DataFrame, folder: str, ks, resume: bool) -> DataFrame:
    out = []
    for k in ks:
        saved = current_model_path(spark, f"{folder}/k={k}/model")
        if resume and saved is not None:
            bundle, source = PipelineModel.load(saved), "saved"
            # The feed may have grown: a saved model only fits the features of its own featuriser.
            model, rows = bundle.stages[-1], fe.drop_estimator(bundle).transform(fs.source)
        else:
            model, rows, source = clu.kmeans(k).fit(dealt), fs.rows, "fitted"
            save_bundle(spark, f"{folder}/k={k}", fs, model)
        assigned = model.transform(rows)
        for split in ("train", "test"):
            part = assigned.where(F.col("split") == split)
            profile = prof.cluster_label_profile(prof.cluster_label_counts(part, by=()), by=())
            SnapshotTable(spark, f"{folder}/profiles/k={k}/split={split}").commit(profile, source)
        sil = clu.score_silhouette(model, rows.where(F.col("split") == "test"), "test")
        out.append((int(k), "euclidean", 20, 1e-4, 42, len(model.clusterCenters()), sil, source))
    return spark.createDataFrame(out, SWEEP_SCHEMA)


def kmeans_train_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save k-means for k in 2, 23, 100, 150 with test silhouette and class profiles."""
    return sweep(spark, root, SWEEP_KS, resume=False).drop("source")


def resume_kmeans_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Continue a k sweep: k values whose model is already saved are loaded, the rest fitted."""
    return sweep(spark, root, SWEEP_KS, resume=True)


def score_by_name(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Score all current records with a saved model: a k of the sweep, or ``best`` of the tuning.

    Fails when no model of that name is saved.  Values unseen in training lose no record.
    """
    folder = ("tuning", "best_model") if name == "best" else ("sweep", f"k={name}", "model")
    scored = clu.score_with_saved_model(scoring_rows(feed(spark, root)), dataset_dir(spark, root, *folder))
    return scored.select("record_id", F.lit(name).alias("model_name"), "cluster_id", "distance")


def score_with_saved_model(spark: SparkSession, root: str, k: int = 23) -> DataFrame:
    """Score all current records with the sweep's model for ``k``, fitted only if none is saved yet."""
    if current_model_path(spark, dataset_dir(spark, root, "sweep", f"k={k}", "model")) is None:
        sweep(spark, root, [k], resume=True)
    return score_by_name(spark, root, str(k))


TUNE_GRID = [clu.Candidate(d, k) for d in ("euclidean", "cosine") for k in (2, 23, 50, 100)]
TUNE_SCHEMA = T.StructType([
    T.StructField("distance_measure", T.StringType()), T.StructField("k", T.IntegerType()),
    T.StructField("val_silhouette", T.DoubleType()), T.StructField("is_best", T.BooleanType()),
    T.StructField("test_silhouette", T.DoubleType()),
])


def fit_chain(train: DataFrame, numeric: list[str], categorical: list[str], candidate: clu.Candidate) -> PipelineModel:
    """Fit the featuriser on all rows of ``train`` and k-means on those that its distance allows."""
    featurizer = fe.fit_featurizer(train, numeric, categorical)
    model = clu.fit_candidates(featurizer.transform(train).select("record_id", "features"), [candidate])[0]
    return PipelineModel(stages=[*featurizer.stages, model])


def kmeans_tune(spark: SparkSession, root: str, grid=None, parallelism: int = 2) -> DataFrame:
    """Tune k-means over distance and k on an inner validation split, refit the winner on all
    training rows, score it on test and save both the unfitted chain and the best model."""
    grid = grid or TUNE_GRID
    layout = feature_layout(feed(spark, root))
    numeric, categorical = list(layout.numeric), list(layout.categorical)
    rows, dictionary = prepared_modelling_rows(spark, root)
    rows = rows.select("record_id", "split", "draw", *numeric, *categorical)
    train_all = rows.where(F.col("split") == "train")
    # Inner split of the training rows: the same per-record draw, rescaled to [0, 1).
    inner = train_all.withColumn("inner", F.when(F.col("draw") / F.lit(0.9) >= 0.9, "validation")
                                 .otherwise("train"))
    inner_train = inner.where(F.col("inner") == "train")
    feat = fe.fit_featurizer(inner_train, numeric, categorical)
    inner_rows = materialize(spark, feat.transform(inner).select("record_id", "inner", "features"),
                             dataset_dir(spark, root, "tuning"))
    fit_rows = inner_rows.where(F.col("inner") == "train")
    val_rows = inner_rows.where(F.col("inner") == "validation")
    models = clu.fit_candidates(fit_rows, grid, parallelism=parallelism)
    scores = [(c, clu.score_silhouette(m, val_rows, "validation")) for c, m in zip(grid, models)]
    best = clu.best_candidate(scores)
    winner = grid[best]
    chain = Pipeline(stages=[*fe.featurizer_stages(numeric, categorical), clu.kmeans(winner.k, winner.distance, max_iter=winner.max_iter)])
    folder = dataset_dir(spark, root, "tuning")
    save_model(spark, f"{folder}/pipeline", chain)
    best_model = fit_chain(train_all, numeric, categorical, winner)
    SnapshotTable(spark, f"{folder}/dictionary").commit(dictionary.coalesce(1), "dictionary")
    save_model(spark, f"{folder}/best_model", best_model)
    test_rows = best_model.transform(rows.where(F.col("split") == "test"))
    test_sil = clu.score_silhouette(best_model.stages[-1], test_rows.drop("cluster_id"), "test")
    out = [(c.distance, c.k, s, i == best, test_sil if i == best else None) for i, (c, s) in enumerate(scores)]
    return spark.createDataFrame(out, TUNE_SCHEMA)


# ---------------------------------------------------------------- baselines

def _saved_k(spark: SparkSession, root: str, model: str = DETECTION_MODEL) -> int:
    return len(load_centroids(read_table(spark, root, CENTROIDS), model))


def _lda_rows(spark: SparkSession, root: str, fs: FeatureSet) -> DataFrame:
    lda = base.fit_lda(_train(fs), _saved_k(spark, root))
    return base.topics(lda, fs.rows)


def lda_topics(spark: SparkSession, root: str) -> DataFrame:
    """Online LDA with as many topics as km_k23 has clusters: mixture and dominant topic.

    Fails on a negative numeric value before anything is fitted.
    """
    fs = featurized(spark, root, check=require_non_negative)
    return _lda_rows(spark, root, fs).select("record_id", "split", "topic_distribution", "prediction")


def _mlp_binary_scores(fs: FeatureSet) -> DataFrame:
    model = base.fit_mlp(_train(fs), "is_anomaly", 2)
    out = base.mlp_scores(model, fs.rows.where(F.col("split") == "test"))
    p = F.col("probabilities")[1]
    return out.withColumn("probability", p).withColumn("prediction", F.when(p > 0.5, 1.0).otherwise(0.0))


def binary_perceptron_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test rows with the probability of an anomaly that a perceptron gives them, and the truth."""
    return _mlp_binary_scores(featurized(spark, root)).select("split", "probability", "is_anomaly")


def mlp_binary(spark: SparkSession, root: str) -> DataFrame:
    """Perceptron (features-100-2) separating normal from anomalous, scored on test rows."""
    fs = featurized(spark, root)
    return _mlp_binary_scores(fs).select("record_id", "probability", "prediction")


def _mlp_multiclass_scores(fs: FeatureSet) -> DataFrame:
    n_classes = fs.dictionary.count()
    model = base.fit_mlp(_train(fs), "label_key", int(n_classes))
    return base.mlp_scores(model, fs.rows.where(F.col("split") == "test"))


def mlp_multiclass(spark: SparkSession, root: str) -> DataFrame:
    """Perceptron (features-100-classes) predicting the class key, scored on test rows."""
    fs = featurized(spark, root)
    return _mlp_multiclass_scores(fs).select("record_id", "prediction", "probability")


COMPARISON_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("split", T.StringType()),
                                  T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])


def _lda_card(spark: SparkSession, root: str, fs: FeatureSet) -> list:
    lda = materialize(spark, _lda_rows(spark, root, fs).withColumn("cluster_id", F.col("prediction").cast("int"))
                      .drop("prediction", *fs.numeric), dataset_dir(spark, root, "scored"))
    k = _saved_k(spark, root)
    train_counts = prof.cluster_label_counts(lda.where(F.col("split") == "train"), by=())
    lda_map = prof.majority_mapping(train_counts, list(range(k)), fs.dictionary)
    lda_flag = prof.flag_by_mapping(lda, lda_map)
    lda_pred = (lda_flag.join(F.broadcast(lda_map.select("cluster_id", "mapped_key")), on="cluster_id", how="left")
                .select("split", F.coalesce(F.col("mapped_key"), F.lit(-1.0)).alias("prediction"),
                        F.col("label_key").alias("label")))
    card = scorecard(lda, lda_flag, lda_pred)
    return [("lda", r.split, r.metric, r.value) for r in card.collect()]


def _mlp_binary_card(spark: SparkSession, root: str, fs: FeatureSet) -> list:
    binary = materialize(spark, _mlp_binary_scores(fs).select("split", F.col("prediction").alias("flag"), "is_anomaly"),
                         dataset_dir(spark, root, "scored"))
    rows = [("auc", r.split, r.auc) for r in met.roc_auc(binary).collect()]
    rows += [("f1_binary", r.split, r.f1) for r in met.weighted_f1(binary, "flag", "is_anomaly").collect()]
    return [("mlp", split, metric, value) for metric, split, value in rows]


def _mlp_multiclass_card(spark: SparkSession, root: str, fs: FeatureSet) -> list:
    multi = materialize(spark, _mlp_multiclass_scores(fs).select("split", "prediction", F.col("label_key").alias("label")),
                        dataset_dir(spark, root, "scored"))
    return [("mlp", r.split, "f1", r.f1) for r in met.weighted_f1(multi, "prediction", "label").collect()]


def model_comparison(spark: SparkSession, root: str, parallelism: int = 4) -> DataFrame:
    """k-means (saved km_k23) against LDA against the perceptrons, in one metrics table.

    The four model fits and scorings are independent Spark jobs over the same featurised
    table, so they are submitted concurrently from driver threads.
    """
    fs = featurized(spark, root, check=require_non_negative)

    def kmeans_card() -> list:
        return [("kmeans", r.split, r.metric, r.value) for r in _kmeans_scorecard(spark, root, fs).collect()]

    tasks = [kmeans_card, lambda: _lda_card(spark, root, fs), lambda: _mlp_binary_card(spark, root, fs),
             lambda: _mlp_multiclass_card(spark, root, fs)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [row for part in pool.map(lambda task: task(), tasks) for row in part]
    result = spark.createDataFrame(rows, COMPARISON_SCHEMA)
    (result.withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("written_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(dataset_dir(spark, root, "model_comparison")))
    return result


def refit_with_swapped_estimator(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved unfitted featuriser-and-k-means chain, swap the k-means stage for online
    LDA with the same k and fit it on training rows; report each modelling row's topic."""
    layout = feature_layout(feed(spark, root))
    numeric, categorical = list(layout.numeric), list(layout.categorical)
    folder = dataset_dir(spark, root, "chains")
    k = _saved_k(spark, root)
    if current_model_path(spark, f"{folder}/kmeans_chain") is None:
        save_model(spark, f"{folder}/kmeans_chain",
                   Pipeline(stages=[*fe.featurizer_stages(numeric, categorical), clu.kmeans(k)]))
    chain = Pipeline.load(current_model_path(spark, f"{folder}/kmeans_chain"))
    stages = chain.getStages()
    swapped = Pipeline(stages=[*stages[:-1], OnlineLDA(k)])
    rows, _ = prepared_modelling_rows(spark, root, with_dictionary=False)
    rows = rows.select("record_id", "split", *numeric, *categorical)
    require_non_negative(rows, numeric)
    train = rows.where(F.col("split") == "train")
    fitted = swapped.fit(train)
    out = base.topics(fitted.stages[-1], PipelineModel(stages=fitted.stages[:-1]).transform(rows))
    return out.select("record_id", "split", F.lit("lda").alias("estimator"), F.col("prediction").alias("topic"))


def model_round_trip(spark: SparkSession, root: str, k: int = 23) -> DataFrame:
    """Fit featuriser and k-means, save them with the dictionary under one name, load them in a
    new session and score every modelling row with both copies."""
    layout = feature_layout(feed(spark, root))
    numeric, categorical = list(layout.numeric), list(layout.categorical)
    rows, dictionary = prepared_modelling_rows(spark, root)
    rows = rows.select("record_id", "split", "label", *numeric, *categorical)
    rows = materialize(spark, rows, dataset_dir(spark, root, "round_trip_rows"))
    model = fit_chain(rows.where(F.col("split") == "train"), numeric, categorical, clu.Candidate("euclidean", k))
    folder = dataset_dir(spark, root, "bundles", f"kmeans_k{k}")
    save_model(spark, f"{folder}/model", model)
    SnapshotTable(spark, f"{folder}/dictionary").commit(dictionary.coalesce(1), "dictionary")
    before = model.transform(rows).select("record_id", "split", F.col("cluster_id").alias("cluster_before"))
    # Score with the saved copy from a new session that shares nothing but the files.
    fresh = spark.newSession()
    loaded = PipelineModel.load(current_model_path(fresh, f"{folder}/model"))
    kept = SnapshotTable(fresh, f"{folder}/dictionary").read()
    if set(map(tuple, kept.collect())) != set(map(tuple, dictionary.select(kept.columns).collect())):
        raise RuntimeError("the saved label dictionary differs from the one that was saved")
    fresh_rows = fresh.read.parquet(*rows.inputFiles())
    scored_path = f"{folder}/scored-{uuid.uuid4().hex[:12]}"
    (loaded.transform(fresh_rows).select("record_id", F.col("cluster_id").alias("cluster_after"))
     .write.mode("errorifexists").parquet(scored_path))
    after = spark.read.parquet(scored_path)
    return before.join(after, on="record_id", how="inner").select(
        "record_id", "split", "cluster_before", "cluster_after")


# ---------------------------------------------------------------- DuckDB statements

# The categorical and numeric columns of the connection feed in table order.
CATEGORICAL_SQL_COLUMNS = ["protocol", "service", "conn_state", "same_endpoint", "logged_in", "guest_login"]


def _index_sql() -> str:
    ranks = [f"""r_{c} AS (
  SELECT {c} AS v, (row_number() OVER (ORDER BY count(*) DESC, {c}) - 1) AS i
  FROM ms WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c}
)""" for c in CATEGORICAL_SQL_COLUMNS]
    cols = [f"coalesce(r_{c}.i, (SELECT count(*) FROM r_{c}))::INTEGER AS {c}_idx" for c in CATEGORICAL_SQL_COLUMNS]
    joins = [f"LEFT JOIN r_{c} ON ms.{c} = r_{c}.v" for c in CATEGORICAL_SQL_COLUMNS]
    return (f"WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL},\n" + ",\n".join(ranks)
            + "\nSELECT ms.record_id, " + ", ".join(cols) + "\nFROM ms " + " ".join(joins))


INDEX_CATEGORIES_SQL = _index_sql()


def _numeric_stats_sql() -> str:
    parts = [f"""SELECT '{c}' AS column_name, count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       min({c}) AS min_value, max({c}) AS max_value, count(*) FILTER (WHERE {c} = 0) AS n_zero
FROM ms WHERE split = 'train'""" for c in NUMERIC_SQL_COLUMNS]
    return f"WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL}\n" + "\nUNION ALL\n".join(parts)


NUMERIC_FEATURE_STATS_SQL = _numeric_stats_sql()
