"""Class-label operators: the label dictionary and label reports.

The dictionary numbers the classes densely so that models and metrics can use numeric
labels: the normal class gets key 0.0, the others follow by descending record count, ties
by label in code-point order.  It is aggregated on the cluster and only its rows -- one per
class -- reach the driver, where their number is checked before it is turned into a small
local table that joins by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.labels import NORMAL_LABEL

# Largest number of distinct classes a dictionary may hold; it is broadcast to every task.
MAX_LABELS = 100_000

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("label", T.StringType(), False),
    T.StructField("label_key", T.DoubleType(), False),
])


def label_counts(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label (hash aggregation with map-side partial counts)."""
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def collect_label_counts(labelled: DataFrame, label: str = "label",
                         max_labels: int = MAX_LABELS) -> list[tuple[str, int]]:
    """Label counts on the driver, after checking that there are at most ``max_labels``."""
    rows = label_counts(labelled, label).limit(max_labels + 1).collect()
    if len(rows) > max_labels:
        raise ValueError(f"more than {max_labels} distinct labels; refusing to build a dictionary")
    return [(r[label], int(r["n"])) for r in rows]


def order_new_labels(counts: list[tuple[str, int]]) -> list[str]:
    """Descending count, ties by label in code-point order."""
    return [label for label, _ in sorted(counts, key=lambda t: (-t[1], _code_points(t[0])))]


def _code_points(s: str) -> tuple[int, ...]:
    return tuple(ord(ch) for ch in s)


def dictionary_rows(counts: list[tuple[str, int]], normal: str = NORMAL_LABEL) -> list[tuple[str, float]]:
    """Keys for a fresh dictionary: ``normal`` first, then by descending count and label."""
    labels = {label for label, _ in counts}
    if normal not in labels:
        raise ValueError(f"the normal class {normal!r} does not occur; cannot build a dictionary")
    rest = order_new_labels([(label, n) for label, n in counts if label != normal])
    return [(normal, 0.0)] + [(label, float(i + 1)) for i, label in enumerate(rest)]


def local_dictionary(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def label_dictionary(labelled: DataFrame, label: str = "label", normal: str = NORMAL_LABEL) -> DataFrame:
    """Dictionary ``(label, label_key)`` over labelled rows; fails if ``normal`` is absent."""
    rows = dictionary_rows(collect_label_counts(labelled, label), normal)
    return local_dictionary(labelled.sparkSession, rows)


def encode_label(df: DataFrame, dictionary: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_key`` from the dictionary (a small local table, joined by broadcast)."""
    d = dictionary.select(F.col("label").alias(label), "label_key")
    return df.join(F.broadcast(d), on=label, how="left")


def label_distribution(labelled: DataFrame, dictionary: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label with its key."""
    counts = label_counts(labelled, label)
    d = dictionary.select(F.col("label").alias(label), "label_key")
    return counts.join(F.broadcast(d), on=label, how="left").select(label, "label_key", "n")


def top_labels(distribution: DataFrame, n: int = 23) -> DataFrame:
    """The ``n`` most frequent labels with a 1-based rank (ties by label)."""
    top = distribution.orderBy(F.col("n").desc(), F.col("label").asc()).limit(n)
    # The ranking below runs on at most ``n`` rows.
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "label", "label_key", "n")


def unknown_label_report(labelled: DataFrame, catalog: DataFrame, label: str = "label") -> DataFrame:
    """Classes in the traffic that the catalogue does not list, with counts and time span.

    Rows are aggregated per label first, so the join with the catalogue sees one row per
    class instead of one per record.
    """
    per_label = (labelled.groupBy(label)
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.min("start_ts").alias("first_start_ts"),
                      F.max("start_ts").alias("last_start_ts")))
    known = catalog.select(F.col("label").alias(label)).distinct()
    return per_label.join(known, on=label, how="left_anti")


def label_category_daily_counts(current: DataFrame, catalog: DataFrame, label: str = "label") -> DataFrame:
    """Current records per start date and catalogue category.

    Unlabelled records count under 'unlabelled' and labels missing from the catalogue under
    'uncatalogued'.  Counting per (date, label) first keeps the catalogue join small.
    """
    per_day = (current.select(F.to_date("start_ts").alias("start_date"),
                              F.when(F.col(label) == "", None).otherwise(F.col(label)).alias("clean"))
               .groupBy("start_date", "clean").agg(F.count(F.lit(1)).alias("n")))
    cats = catalog.select(F.col("label").alias("clean"), "category")
    joined = per_day.join(cats, on="clean", how="left")
    category = (F.when(F.col("clean").isNull(), "unlabelled")
                .when(F.col("category").isNull(), "uncatalogued")
                .otherwise(F.col("category")))
    return (joined.groupBy("start_date", category.alias("category"))
            .agg(F.sum("n").cast("bigint").alias("n")))


def extend_dictionary(existing: list[tuple[str, float]], counts: list[tuple[str, int]],
                      normal: str = NORMAL_LABEL) -> list[tuple[str, float]]:
    """Keep every existing key and append unseen labels after the largest key.

    New labels are ordered by descending count, ties by label.  With no existing
    dictionary this is a fresh one (normal first).
    """
    if not existing:
        return dictionary_rows(counts, normal)
    known = {label for label, _ in existing}
    next_key = max(key for _, key in existing) + 1.0
    new = order_new_labels([(label, n) for label, n in counts if label not in known])
    return list(existing) + [(label, next_key + i) for i, label in enumerate(new)]
