"""Cluster profiles: contingency tables, label mixes, majority mapping and the anomaly flag.

Every report starts from the cluster x label contingency table, which is a partial
(map-side combined) count; the later steps work on that small table, never on records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.labels import NORMAL_LABEL


def cluster_label_counts(assigned: DataFrame, by: tuple[str, ...] = ("split",),
                         cluster: str = "cluster_id", label: str = "label_key") -> DataFrame:
    """Rows per (group..., cluster, label); empty cells are absent."""
    return assigned.groupBy(*by, cluster, label).agg(F.count(F.lit(1)).alias("n"))


def sorted_pairs(counts: DataFrame, keys: list[str], label: str, n: str = "n") -> DataFrame:
    """Per group of ``keys``, the (label, n) pairs ordered by n descending, then label.

    The pairs come from the contingency table, so each list has at most one entry per label.
    """
    pairs = F.sort_array(F.collect_list(F.struct((-F.col(n)).alias("neg_n"), F.col(label).alias("lab"))))
    return (counts.groupBy(*keys).agg(pairs.alias("_pairs"))
            .withColumn("label_dist", F.transform("_pairs", lambda p: F.struct(
                p["lab"].alias(label), (-p["neg_n"]).cast("bigint").alias(n))))
            .drop("_pairs"))


def cluster_label_profile(counts: DataFrame, by: tuple[str, ...] = ("split",),
                          cluster: str = "cluster_id", label: str = "label_key") -> DataFrame:
    """Per (group..., cluster): its (label_key, n) pairs, largest first, ties by key."""
    return sorted_pairs(counts, [*by, cluster], label)


def ordered_cluster_report(profile: DataFrame, n: int = 150, cluster: str = "cluster_id") -> DataFrame:
    """The first ``n`` profiles by ascending cluster id with a 1-based position."""
    top = profile.orderBy(cluster).limit(n)
    w = Window.orderBy(cluster)
    return top.select(F.row_number().over(w).cast("int").alias("position"), cluster, "label_dist")


def cluster_composition(assigned: DataFrame, cluster: str = "cluster_id", label: str = "label") -> DataFrame:
    """What each cluster holds: size, number of labels, top label and share, label mix."""
    counts = assigned.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("n"))
    mix = sorted_pairs(counts, [cluster], label)
    n_rows = F.aggregate("label_dist", F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"])
    return (mix.select(cluster, "label_dist", n_rows.alias("n_rows"),
                       F.size("label_dist").cast("bigint").alias("n_labels"),
                       F.col("label_dist")[0][label].alias("top_label"),
                       F.col("label_dist")[0]["n"].alias("_top_n"))
            .select(cluster, "n_rows", "n_labels", "top_label",
                    (F.col("_top_n") / F.col("n_rows")).alias("top_share"), "label_dist"))


MAPPING_SCHEMA = "cluster_id int, mapped_label string, mapped_key double, n_train bigint, is_normal boolean"

# Largest number of clusters a mapping may hold; it is broadcast to every task.
MAX_CLUSTERS = 1_000_000


def majority_mapping(train_counts: DataFrame, cluster_ids: list[int], dictionary: DataFrame,
                     cluster: str = "cluster_id", normal: str = NORMAL_LABEL) -> DataFrame:
    """Map each cluster to its most common training label (ties to the lowest key).

    ``train_counts`` is the (cluster, label_key, n) table of training rows and
    ``cluster_ids`` lists every cluster of the model, so clusters without training rows
    appear with a null label and count as not normal.  The winners are computed on the
    cluster; only one row per cluster reaches the driver, and the mapping comes back as a
    small local table that joins by broadcast.
    """
    best = (train_counts.groupBy(cluster)
            .agg(F.max(F.struct(F.col("n"), (-F.col("label_key")).alias("neg_key"))).alias("_best"),
                 F.sum("n").cast("bigint").alias("n_train"))
            .select(cluster, (-F.col("_best.neg_key")).alias("mapped_key"), "n_train")
            .limit(MAX_CLUSTERS + 1).collect())
    if len(best) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} clusters; refusing to build a mapping")
    names = {float(r["label_key"]): r["label"] for r in dictionary.collect()}
    found = {int(r[cluster]): (float(r["mapped_key"]), int(r["n_train"])) for r in best}
    rows = []
    for cid in sorted(set(int(c) for c in cluster_ids) | set(found)):
        key, n = found.get(cid, (None, 0))
        label = names.get(key) if key is not None else None
        rows.append((cid, label, key, n, label == normal))
    return train_counts.sparkSession.createDataFrame(rows, MAPPING_SCHEMA).withColumnRenamed("cluster_id", cluster)


def flag_by_mapping(assigned: DataFrame, mapping: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Add ``flag``: 0.0 when the row's cluster is a normal cluster, else 1.0.

    The mapping has one row per cluster of the model, so it joins by broadcast.
    """
    m = mapping.select(cluster, F.col("is_normal").alias("_is_normal"))
    return (assigned.join(F.broadcast(m), on=cluster, how="left")
            .withColumn("flag", F.when(F.coalesce(F.col("_is_normal"), F.lit(False)), 0.0).otherwise(1.0))
            .drop("_is_normal"))


def purity_entropy(train_counts: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Per cluster: rows, share of the largest class and the class entropy (natural log)."""
    w = Window.partitionBy(cluster)
    with_n = train_counts.withColumn("_total", F.sum("n").over(w))
    p = F.col("n") / F.col("_total")
    return (with_n.groupBy(cluster)
            .agg(F.first("_total").cast("bigint").alias("n"),
                 (F.max("n") / F.first("_total")).alias("purity"),
                 F.sum(-p * F.log(p)).alias("_h"))
            .select(cluster, "n", "purity", (F.col("_h") + F.lit(0.0)).alias("entropy")))
