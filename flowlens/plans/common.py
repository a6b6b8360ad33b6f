"""Shared steps of the end-to-end jobs: reading the feed and building modelling rows."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.labels import has_label
from flowlens.operators.labels import label_dictionary
from flowlens.operators.records import current_records, modelling_rows, no_null, with_clean_label
from flowlens.operators.splits import random_split
from flowlens.session import work_dir
from flowlens.sources.tables import feature_layout, read_table

FEED = "conn_records"
CENTROIDS = "centroid_sets"
CATALOG = "label_catalog"
LINES = "record_lines"
MANIFEST = "capture_files"
DESCRIPTOR = "field_specs"

SPLIT_SEED = 42
TRAIN_FRACTION = 0.9


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def dataset_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Working folder for artifacts derived from the tables under ``root``."""
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", root.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, f"{tail}-{digest}", *parts)


def numeric_columns(spark: SparkSession, root: str) -> list[str]:
    return list(feature_layout(feed(spark, root)).numeric)


def split_modelling_rows(spark: SparkSession, root: str) -> DataFrame:
    """Modelling rows with ``split`` ('train'/'test') and ``draw``."""
    return random_split(modelling_rows(feed(spark, root)), TRAIN_FRACTION, SPLIT_SEED)


def dictionary_for(spark: SparkSession, root: str) -> DataFrame:
    """Label dictionary over all labelled current records (taken before any split)."""
    return label_dictionary(labelled_current(spark, root).select("label"))


def labelled_current(spark: SparkSession, root: str) -> DataFrame:
    """Current records with a clean label (``label``) and the delivered one (``label_raw``)."""
    return with_clean_label(current_records(feed(spark, root))).where(has_label("label"))


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new Parquet table below ``folder`` and read it back.

    Used where several jobs (fits, evaluations) would otherwise each replay the same long
    lineage, including the dedupe shuffle; a lost executor then costs a re-read of files.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def prepared_modelling_rows(spark: SparkSession, root: str,
                            with_dictionary: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Labelled current records written once, then split into modelling rows.

    Returns (modelling rows with ``split``, ``draw`` and -- when ``with_dictionary`` --
    ``label_key``; the dictionary or None).  The dictionary is counted over every labelled
    current record (before the null-numeric filter and before any split) from the written
    table, so the whole preparation costs one dedupe shuffle.
    """
    numeric = numeric_columns(spark, root)
    labelled = labelled_current(spark, root).withColumn("_complete", no_null(numeric))
    table = materialize(spark, labelled, dataset_dir(spark, root, "prepared"))
    rows = random_split(table.where(F.col("_complete")).drop("_complete"), TRAIN_FRACTION, SPLIT_SEED)
    if not with_dictionary:
        return rows, None
    dictionary = label_dictionary(table.select("label"))
    return rows.join(F.broadcast(dictionary), on="label", how="left"), dictionary
