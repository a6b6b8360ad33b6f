"""Jobs that train on delivered capture files, score them and split them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.labels import has_label
from flowlens.operators import labels as lab
from flowlens.operators import profiles as prof
from flowlens.operators.assign import assign_to_centroids
from flowlens.operators.detector import fit_detector, judged
from flowlens.operators.records import fingerprint
from flowlens.operators.splits import random_split
from flowlens.plans.capture import ingest_capture_files
from flowlens.plans.common import (CENTROIDS, MANIFEST, SPLIT_SEED, TRAIN_FRACTION, dataset_dir, materialize,
                                   numeric_columns)
from flowlens.plans.models import scorecard
from flowlens.plans.saved_model import DETECTION_MODEL, majority_cluster_mapping
from flowlens.sources.capture import first_deliveries
from flowlens.sources.centroids import load_centroids
from flowlens.sources.snapshots import SnapshotTable
from flowlens.sources.tables import feature_layout, read_table


def _digest(rows: DataFrame) -> str:
    return rows.agg(fingerprint().alias("digest")).first()["digest"]


def train_from_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered capture files, train and save a k-means detector, and score it per split.

    The detector (featuriser with k-means, mapping), the label dictionary and the class profiles are
    written to one folder and committed together under a fingerprint of the records. A run that finds
    no new record, such as after a repeated delivery, uses what is saved.
    """
    records = ingest_capture_files(spark, root).where(has_label("label"))
    layout = feature_layout(records.drop("file_id", "line_no"))
    key = F.concat("file_id", F.lit(":"), "line_no")
    rows = materialize(spark, random_split(records.withColumn("line_key", key), TRAIN_FRACTION, SPLIT_SEED, "line_key"),
                       dataset_dir(spark, root, "capture_rows"))
    saved, batch = SnapshotTable(spark, dataset_dir(spark, root, "capture_model")), _digest(records)

    def train(folder: str) -> None:
        dictionary = lab.label_dictionary(rows.select("label"))
        detector = fit_detector(rows.where("split = 'train'"), layout.numeric, layout.categorical, key="line_key")
        keyed = lab.encode_label(detector.model.transform(rows), dictionary)
        detector.model.write().save(f"{folder}/model")
        dictionary.coalesce(1).write.parquet(f"{folder}/dictionary")
        detector.mapping.coalesce(1).write.parquet(f"{folder}/mapping")
        prof.cluster_label_profile(prof.cluster_label_counts(keyed)).write.parquet(f"{folder}/profiles")

    head = saved.latest()
    if head is None or head.batch_id != batch:
        saved.commit_with(train, batch)
    folder = saved.latest_path()
    assigned = materialize(spark, PipelineModel.load(f"{folder}/model").transform(rows).select(
        "split", "label", "cluster_id", "features"), dataset_dir(spark, root, "scored"))
    found = judged(assigned, spark.read.parquet(f"{folder}/mapping"))
    sizes = spark.createDataFrame([("train",), ("test",)], "split string").join(
        assigned.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows")), "split", "left")
    wanted = sizes.select("split", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.explode(F.array(
        *map(F.lit, ("silhouette", "auc", "f1", "f1_binary")))).alias("metric"))
    return wanted.join(scorecard(assigned, found, found), ["split", "metric"], "left").select(
        "split", "metric", "n_rows", "value")


def alerts(spark: SparkSession, root: str) -> DataFrame | None:
    """Flagged records of all files triaged so far: file_id, line_no and cluster_id."""
    known = SnapshotTable(spark, dataset_dir(spark, root, "alerts")).read_all()
    return None if known is None else known.where("line_no IS NOT NULL")


def triage_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Which delivered capture files hold anomalous traffic, and of what kind.

    Flagged records of files not seen before are added to the alert table. One commit holds them together
    with a row for each such file (without ``line_no``), so a stopped run leaves nothing behind and a
    repeated one adds nothing.
    """
    numeric = numeric_columns(spark, root)
    mapping = majority_cluster_mapping(spark, root).select("cluster_id", "mapped_label", "is_normal")
    scored = assign_to_centroids(ingest_capture_files(spark, root), numeric,
                                 load_centroids(read_table(spark, root, CENTROIDS), DETECTION_MODEL))
    named = prof.flag_by_mapping(scored, mapping).join(F.broadcast(mapping.drop("is_normal")), "cluster_id", "left")
    named = materialize(spark, named.select("file_id", "line_no", "cluster_id", "flag", "mapped_label"),
                        dataset_dir(spark, root, "triaged"))

    table = SnapshotTable(spark, dataset_dir(spark, root, "alerts"))
    known = table.read_all()
    files = named.select("file_id").distinct()
    new = files if known is None else files.join(known.where("line_no IS NULL"), "file_id", "left_anti")
    new = materialize(spark, new.select("file_id"), dataset_dir(spark, root, "triaged"))
    if not new.isEmpty():
        found = named.where("flag = 1").join(new, "file_id", "left_semi").select("file_id", "line_no", "cluster_id")
        done = new.select("file_id", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("int").alias("cluster_id"))
        table.commit(found.unionByName(done), _digest(new))

    # Counts per file and class are small; the most common class is chosen among them.
    cells = named.groupBy("file_id", "flag", "mapped_label").agg(F.count(F.lit(1)).alias("n"))
    flagged = F.col("flag") == 1.0
    main = F.min(F.when(flagged & F.col("mapped_label").isNotNull(), F.struct((-F.col("n")).alias("n"), "mapped_label")))
    per_file = cells.groupBy("file_id").agg(F.sum("n").alias("n_records"), F.sum(F.when(flagged, F.col("n"))).alias("n_flagged"),
                                            main.alias("main"))
    return first_deliveries(read_table(spark, root, MANIFEST)).join(per_file, "file_id", "left").select(
        "file_id", "file_name", "sensor_id", "received_ts", F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.coalesce("n_flagged", F.lit(0)).alias("n_flagged"),
        (F.coalesce("n_flagged", F.lit(0)) / F.col("n_records")).alias("flagged_share"),
        F.col("main.mapped_label").alias("main_label"))


def store_keyless_split(spark: SparkSession, root: str, test_share: float = 0.1) -> DataFrame:
    """Labelled capture records without their keys, split once into train and test and stored.

    Nothing identifies a row, so each gets its own random draw when it is stored. Later runs and
    sessions read the stored rows; only new records lead to a new split.
    """
    records = ingest_capture_files(spark, root).where(has_label("label"))
    stored, batch = SnapshotTable(spark, dataset_dir(spark, root, "keyless_split")), _digest(records)
    head = stored.latest()
    if head is None or head.batch_id != batch:
        stored.commit(records.drop("file_id", "line_no").withColumn(
            "split", F.when(F.rand() < test_share, "test").otherwise("train")), batch)
    return stored.read()
