"""Reproducible train/test splits and samples drawn from a hash of the row key.

Every decision is a threshold on ``unit_draw(key, seed)``, a pure function of the key, so
a split needs no shuffle, scans its input once, never depends on partitioning or on
other rows, and a record keeps its side when the table grows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.hashing import unit_draw
from flowlens.sources.tables import KEY_COLUMN


def random_split(df: DataFrame, train_fraction: float = 0.9, seed: int = 42,
                 key: str = KEY_COLUMN) -> DataFrame:
    """Add ``draw`` and ``split``: 'test' when draw >= train_fraction, else 'train'."""
    draw = unit_draw(key, seed)
    return (df.withColumn("draw", draw)
            .withColumn("split", F.when(F.col("draw") >= F.lit(train_fraction), "test").otherwise("train")))


def _fraction_for(label: Column, fractions: Mapping[str, float] | None, default: float) -> Column:
    if not fractions:
        return F.lit(float(default))
    pairs = []
    for k, v in fractions.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.coalesce(F.element_at(F.create_map(*pairs), label), F.lit(float(default)))


def stratified_split(df: DataFrame, label: str = "label", train_fraction: float = 0.9,
                     fractions: Mapping[str, float] | None = None, seed: int = 42,
                     key: str = KEY_COLUMN) -> DataFrame:
    """Split each class with its own train fraction in one scan of the input.

    Each class's test share approaches ``1 - fraction``; a rare class may get no test rows.
    """
    f = _fraction_for(F.col(label), fractions, train_fraction)
    return df.withColumn("split", F.when(unit_draw(key, seed) >= f, "test").otherwise("train"))


def split_summary(split_rows: DataFrame, label: str = "label") -> DataFrame:
    """Per class: rows in train and test and the test share."""
    return (split_rows.groupBy(label)
            .agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                 F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
            .withColumn("test_share",
                        F.try_divide(F.col("n_test").cast("double"),
                                     (F.col("n_train") + F.col("n_test")).cast("double"))))


def stratified_sample(labelled: DataFrame, per_label: int = 1000, seed: int = 7,
                      label: str = "label", key: str = KEY_COLUMN) -> DataFrame:
    """Class-balanced sample: label l is kept with probability min(1, per_label / n_l).

    Class sizes are counted with a partial aggregation and joined back (the class table has
    one row per label, so the join is a broadcast); no class is ever gathered into one task.
    """
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n_l"))
    frac = F.least(F.lit(1.0), F.lit(float(per_label)) / F.col("_n_l"))
    return (labelled.join(F.broadcast(counts), on=label, how="inner")
            .where(unit_draw(key, seed) < frac)
            .drop("_n_l"))
