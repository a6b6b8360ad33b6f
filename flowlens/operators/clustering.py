"""k-means training, tuning and model bookkeeping with MLlib.

Training is iterative, so its input should be a materialised table (see
``plans.models.featurized``) rather than a long lineage; MLlib caches the training
instances itself.  Only fitted centres (k x d values) return to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.metrics import silhouette
from flowlens.sources.snapshots import current_model_path
from flowlens.sources.tables import KEY_COLUMN


def kmeans(k: int, distance: str = "euclidean", seed: int = 42, max_iter: int = 20,
           tol: float = 1e-4, features: str = "features") -> KMeans:
    """k-means with k-means|| seeding; the defaults are those used throughout the library."""
    return KMeans(k=k, distanceMeasure=distance, seed=seed, maxIter=max_iter, tol=tol,
                  initMode="k-means||", featuresCol=features, predictionCol="cluster_id")


#: Training rows per partition; one partition is the work of one task in every iteration.
ROWS_PER_PARTITION = 200_000


def even_partitions(train: DataFrame, key: str = KEY_COLUMN, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """The same rows in partitions of about equal size, placed and ordered by a hash of their key.

    k-means|| draws its first centres partition by partition. Placed like this, the same rows give
    the same model however they were stored, and no iteration waits for one large partition. Small tables
    get eight partitions.
    """
    parts = max(8, -(-train.count() // rows_per_partition))
    return train.repartition(parts, F.xxhash64(key)).sortWithinPartitions(F.xxhash64(key), key)


@contextmanager
def dealt_once(train: DataFrame, key: str = KEY_COLUMN) -> Iterator[DataFrame]:
    """The features of ``even_partitions`` for several fits, which then need not deal and sort the rows again.

    The dealt rows stay on the executors' disks until the block ends. The result is a selection from them and
    not the persisted table itself, since MLlib would not cache that in its own, faster form.
    """
    rows = even_partitions(train.select(key, "features"), key).persist(StorageLevel.DISK_ONLY)
    try:
        yield rows.select("features")
    finally:
        rows.unpersist()


def centres_table(model: KMeansModel, assigned_train: DataFrame) -> DataFrame:
    """One row per fitted centre with the number of training rows assigned to it."""
    spark = assigned_train.sparkSession
    centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType()),
                           T.StructField("center", T.ArrayType(T.DoubleType()))])
    counts = assigned_train.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_train"))
    return (spark.createDataFrame(centres, schema)
            .join(counts, on="cluster_id", how="left")
            .select("cluster_id", "center", F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train")))


def nonzero_rows(df: DataFrame, features: str = "features") -> DataFrame:
    """Rows whose feature vector has at least one non-zero entry (needed by cosine k-means)."""
    return df.where(F.exists(vector_to_array(F.col(features)), lambda v: v != 0.0))


@dataclass
class Candidate:
    distance: str
    k: int
    max_iter: int = 20
    seed: int = 42


def fit_candidates(train: DataFrame, candidates: Sequence[Candidate], parallelism: int = 2) -> list[KMeansModel]:
    """Fit several k-means candidates on the same (materialised) training table.

    Candidates are independent Spark jobs, so up to ``parallelism`` of them are submitted
    concurrently from driver threads and share the cluster's slots.  Those of one distance also
    share the dealt training rows.
    """
    fitted: dict[int, KMeansModel] = {}
    for distance in dict.fromkeys(c.distance for c in candidates):
        own = [i for i, c in enumerate(candidates) if c.distance == distance]
        with (dealt_once(nonzero_rows(train) if distance == "cosine" else train) as rows,
              ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool):
            fitted |= zip(own, pool.map(lambda i: kmeans(
                candidates[i].k, distance, candidates[i].seed, candidates[i].max_iter).fit(rows), own))
    return [fitted[i] for i in range(len(candidates))]


def score_silhouette(model: KMeansModel, rows: DataFrame, split_value: str = "all") -> float | None:
    """Squared-Euclidean silhouette of ``model``'s assignment of ``rows`` (None if < 2 clusters)."""
    assigned = model.transform(rows).withColumn("_group", F.lit(split_value))
    result = silhouette(assigned, "features", "cluster_id", "_group").collect()
    return result[0]["silhouette"] if result else None


def best_candidate(scores: Sequence[tuple[Candidate, float | None]]) -> int:
    """Index of the highest score; ties prefer euclidean, then smaller k."""
    def key(i: int):
        cand, score = scores[i]
        return (-(score if score is not None else float("-inf")), cand.distance != "euclidean", cand.k)
    return min(range(len(scores)), key=key)


def score_with_saved_model(df: DataFrame, folder: str) -> DataFrame:
    """Load the current model saved under ``folder`` (a fitted pipeline or model) and score ``df``.

    Models are saved as committed versions (``sources.snapshots.save_model``); the newest
    committed one is used, so a save that stopped half-way is never loaded.
    """
    path = current_model_path(df.sparkSession, folder)
    if path is None:
        raise FileNotFoundError(f"no saved model under {folder}")
    model = PipelineModel.load(path)
    scored = model.transform(df)
    return with_center_distance(scored, model.stages[-1]) if isinstance(model.stages[-1], KMeansModel) else scored


def with_center_distance(assigned: DataFrame, model: KMeansModel, features: str = "features") -> DataFrame:
    """Add ``distance``, the squared distance between a row's features and its cluster's centre."""
    centres = assigned.sparkSession.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster_id int, _center array<double>")
    squares = F.zip_with(vector_to_array(F.col(features)), "_center", lambda a, b: (a - b) * (a - b))
    return (assigned.join(F.broadcast(centres), "cluster_id", "left")
            .withColumn("distance", F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).drop("_center"))
