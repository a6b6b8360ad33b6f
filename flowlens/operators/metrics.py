"""Quality metrics computed from small aggregated tables.

Each metric is grouped by ``split`` (or any other columns), so train and test come out of
one pass.  Classification metrics start from the (truth, prediction) contingency table,
which is a partial count, never from individual rows on the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def confusion_counts(df: DataFrame, flag: str = "flag", truth: str = "is_anomaly",
                     by: Sequence[str] = ("split",)) -> DataFrame:
    """tp, fp, tn and fn of a 0/1 flag against 0/1 truth, per group."""
    f, t = F.col(flag), F.col(truth)
    return df.groupBy(*by).agg(
        F.count(F.when((f == 1.0) & (t == 1.0), 1)).alias("tp"),
        F.count(F.when((f == 1.0) & (t == 0.0), 1)).alias("fp"),
        F.count(F.when((f == 0.0) & (t == 0.0), 1)).alias("tn"),
        F.count(F.when((f == 0.0) & (t == 1.0), 1)).alias("fn"))


def auc_from_confusion(confusion: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """ROC AUC of a hard 0/1 score: (TPR + TNR) / 2, null when a class is missing."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    auc = F.when((pos > 0) & (neg > 0),
                 (F.col("tp") / pos + F.col("tn") / neg) / F.lit(2.0))
    return confusion.select(*by, auc.cast("double").alias("auc"))


def roc_auc(df: DataFrame, flag: str = "flag", truth: str = "is_anomaly",
            by: Sequence[str] = ("split",)) -> DataFrame:
    return auc_from_confusion(confusion_counts(df, flag, truth, by), by)


def weighted_f1(df: DataFrame, prediction: str = "prediction", label: str = "label",
                by: Sequence[str] = ("split",)) -> DataFrame:
    """F1 per true class weighted by its share of rows.

    f1 = sum over true classes c of (n_c / n) * 2 * TP_c / (n_c + predicted_c); predictions
    of classes absent from the truth only count in predicted_c.  Everything comes from the
    (truth, prediction) cell counts: n_c, predicted_c and n are window sums over that small
    table, and only diagonal cells (TP_c > 0) add to the sum, so the rows are read once.
    """
    by = list(by)
    cells = df.groupBy(*by, F.col(label).alias("_t"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    n_c = F.sum("_n").over(Window.partitionBy(*by, "_t"))
    predicted_c = F.sum("_n").over(Window.partitionBy(*by, "_p"))
    n = F.sum("_n").over(Window.partitionBy(*by))
    scored = cells.select(*by, "_t", "_p", "_n", n_c.alias("n_c"), predicted_c.alias("predicted_c"), n.alias("n"))
    term = F.when(F.col("_t") == F.col("_p"),
                  (F.col("n_c") / F.col("n")) * F.lit(2.0) * F.col("_n") / (F.col("n_c") + F.col("predicted_c")))
    return scored.groupBy(*by).agg(F.coalesce(F.sum(term), F.lit(0.0)).cast("double").alias("f1"))


def detection_rate(df: DataFrame, group: Sequence[str], flag: str = "flag") -> DataFrame:
    """Rows, flagged rows and flagged share per group."""
    return (df.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(flag) == 1.0, 1)).alias("n_flagged"))
            .withColumn("flagged_share", F.col("n_flagged") / F.col("n")))


SILHOUETTE_SCHEMA = T.StructType([T.StructField("split", T.StringType()),
                                  T.StructField("silhouette", T.DoubleType())])

# Largest (groups x clusters x feature width) of cluster sums; they travel to the tasks with
# the scoring function.
MAX_STATS_VALUES = 2_000_000


def _cluster_stats(df: DataFrame, features: str, cluster: str, by: str) -> dict:
    """Per group and cluster: row count, feature-vector sum and summed squared norm.

    One aggregation pass with map-side partial sums; only k x d numbers per group return.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    arr = F.col(features)
    sq = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v * v)
    rows = (df.groupBy(by, cluster)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(sq).alias("psi"),
                 Summarizer.sum(array_to_vector(arr)).alias("y"))
            .collect())
    width = max((len(r["y"]) for r in rows), default=0)
    if len(rows) * max(width, 1) > MAX_STATS_VALUES:
        raise ValueError("too many clusters x features to score the silhouette")
    stats: dict = {}
    for r in rows:
        stats.setdefault(r[by], []).append((int(r[cluster]), int(r["n"]), float(r["psi"]), r["y"].toArray()))
    return stats


def silhouette(df: DataFrame, features: str = "features", cluster: str = "cluster_id",
               by: str = "split") -> DataFrame:
    """Mean squared-Euclidean silhouette per group, null with fewer than two clusters.

    For a point x and a cluster C with N rows, vector sum Y and summed squared norms P, the
    mean squared distance from x to C is |x|^2 + P/N - 2 x.Y/N.  a is that for x's own
    cluster times N/(N-1), b the smallest over the other clusters, and the point scores
    (b - a) / max(a, b) (0 when alone in its cluster or when a = b).  Cluster sums come from
    one aggregation; points are then scored in Arrow batches against those sums, so the cost
    is rows x clusters with no pairwise join, and all groups are scored in the same pass.
    ``features`` may be a vector or an array column.
    """
    from pyspark.ml.functions import vector_to_array

    spark = df.sparkSession
    data = df if isinstance(df.schema[features].dataType, T.ArrayType) else \
        df.withColumn(features, vector_to_array(F.col(features)))
    data = data.select(F.col(by).cast("string").alias("_g"), F.col(cluster).cast("long").alias("_c"),
                       F.col(features).alias("_x"))
    stats = _cluster_stats(data, "_x", "_c", "_g")
    tables = {}
    for group, items in stats.items():
        items = sorted(items, key=lambda t: t[0])
        if len(items) < 2:
            continue
        ids = np.array([c for c, _, _, _ in items], dtype=np.int64)
        n = np.array([m for _, m, _, _ in items], dtype=np.float64)
        psi = np.array([p for _, _, p, _ in items])
        y = np.vstack([v for _, _, _, v in items])
        tables[group] = (ids, n, psi, y)
    out = [(g, None) for g in stats if g not in tables]
    if tables:
        score = _point_scorer(tables)
        means = (data.where(F.col("_g").isin(list(tables)))
                 .select("_g", score(F.col("_g"), F.col("_c"), F.col("_x")).alias("_s"))
                 .groupBy("_g").agg(F.avg("_s").alias("s")).collect())
        out += [(r["_g"], float(r["s"])) for r in means]
    return spark.createDataFrame(sorted(out, key=lambda t: str(t[0])), SILHOUETTE_SCHEMA).withColumnRenamed("split", by)


def cosine_silhouette(df: DataFrame, features: str = "features", cluster: str = "cluster_id",
                      by: str = "split") -> DataFrame:
    """Mean silhouette per group with 1 - cosine similarity as the distance.

    For vectors of length one the squared Euclidean distance is twice that, and a silhouette does not
    change when all distances double. ``features`` is a vector column without all-zero rows.
    """
    from pyspark.ml.feature import Normalizer

    unit = Normalizer(inputCol=features, outputCol="_unit").transform(df)
    return silhouette(unit, "_unit", cluster, by)


def ranking_auc(df: DataFrame, score: str, truth: str = "is_anomaly", by: Sequence[str] = ("split",),
                scores_per_task: int = 1_000_000) -> DataFrame:
    """Area under the ROC curve of any numeric score: n_anomalous, n_normal and auc per group.

    That is the share of (anomalous, normal) pairs in which the anomalous row scores higher, equal scores
    counting half. Rows are first counted per distinct score. The scores are then cut at their
    quantiles into ranges; the normal rows below a score are those of the lower ranges, a small table,
    and those before it in its own range. No task ever sorts all scores. Rows with a null score or
    truth take no part, NaN is above all numbers, and auc is null if either kind is missing.
    """
    from pyspark.ml.feature import Bucketizer

    by = list(by)
    cells = df.where(F.col(score).isNotNull() & F.col(truth).isNotNull()).groupBy(
        *by, F.col(score).cast("double").alias("_score")).agg(
        F.count(F.when(F.col(truth) == 1, 1)).alias("_pos"), F.count(F.when(F.col(truth) != 1, 1)).alias("_neg"))
    ranges = min(10_000, cells.count() // scores_per_task + 1)
    cuts = cells.approxQuantile("_score", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)}), math.inf]
    if len(splits) > 2:
        cells = Bucketizer(splits=splits, inputCol="_score", outputCol="_range", handleInvalid="keep").transform(cells)
    else:
        cells = cells.withColumn("_range", F.lit(0.0))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower = cells.groupBy(*by, "_range").agg(F.sum("_neg").alias("_n")).select(
        *by, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lower"))
    inside = Window.partitionBy(*by, "_range").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = cells.withColumn("_inside", F.coalesce(F.sum("_neg").over(inside), F.lit(0))).join(lower, [*by, "_range"])
    below = F.col("_lower") + F.col("_inside") + F.col("_neg") / 2
    totals = ranked.groupBy(*by).agg(F.sum("_pos").alias("n_anomalous"), F.sum("_neg").alias("n_normal"),
                                     F.sum(F.col("_pos").cast("double") * below).alias("_won"))
    pairs = F.col("n_anomalous").cast("double") * F.col("n_normal")
    return totals.select(*by, "n_anomalous", "n_normal", F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))


def usual_values(rows: DataFrame, columns: Sequence[str], usual: Column) -> list[tuple[float | None, float | None]]:
    """Each column's mean over the ``usual`` rows and its sample standard deviation over all ``rows``."""
    found = rows.agg(*[F.avg(F.when(usual, F.col(c))) for c in columns], *[F.stddev_samp(c) for c in columns]).first()
    return list(zip(found[:len(columns)], found[len(columns):]))


def adjusted_rand_index(cells: Sequence[tuple[int, int, int]]) -> float | None:
    """Agreement of two groupings from (group in one, group in the other, rows); None without rows.

    1 for equal groupings whatever their numbers, about 0 for unrelated ones (Hubert and Arabie, 1985).
    """
    one, other = Counter(), Counter()
    for a, b, n in cells:
        one[a] += n
        other[b] += n
    total = sum(one.values())
    if not total:
        return None
    both, in_one, in_other = (sum(math.comb(n, 2) for n in sizes) for sizes in (
        [n for _, _, n in cells], one.values(), other.values()))
    expected = in_one * in_other / max(1, math.comb(total, 2))
    most = (in_one + in_other) / 2
    return 1.0 if most == expected else (both - expected) / (most - expected)


def _point_scorer(tables: dict):
    """Pandas UDF scoring each point's silhouette against its group's cluster sums."""

    @F.pandas_udf("double")
    def score(group: pd.Series, cluster: pd.Series, feats: pd.Series) -> pd.Series:
        result = np.zeros(len(group))
        for g in group.unique():
            ids, n, psi, y = tables[g]
            rows = np.flatnonzero((group == g).to_numpy())
            x = np.vstack(feats.iloc[rows].to_numpy())
            own = np.searchsorted(ids, cluster.iloc[rows].to_numpy())
            d = (x * x).sum(axis=1)[:, None] + (psi / n)[None, :] - 2.0 * (x @ y.T) / n[None, :]
            n_own = n[own]
            a = d[np.arange(len(rows)), own] * n_own / np.maximum(n_own - 1.0, 1.0)
            d[np.arange(len(rows)), own] = np.inf
            b = d.min(axis=1)
            s = np.where(a < b, 1.0 - a / np.where(b == 0, 1.0, b), np.where(a > b, b / np.where(a == 0, 1.0, a) - 1.0, 0.0))
            result[rows] = np.where(n_own <= 1.0, 0.0, s)
        return pd.Series(result)

    return score
