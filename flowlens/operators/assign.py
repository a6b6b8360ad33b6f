"""Assignment of records to the centres of a saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.vectors import nearest_center


def assign_to_centroids(df: DataFrame, columns: Sequence[str],
                        centres: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """Add ``cluster_id`` (nearest centre) and ``distance`` (its squared distance).

    Distances are compared after rounding to 9 places, ties to the lowest id.  Assignment
    is a narrow projection (no join, no shuffle): only the numeric columns cross to the
    vectorised distance kernel, the other columns stay in the JVM.
    """
    # The kernel always returns a cluster; declaring the id non-null keeps the optimizer from
    # adding an is-not-null filter above the kernel, which would evaluate it a second time.
    return (df.withColumn("_nearest", nearest_center(columns, centres))
            .withColumn("cluster_id", F.coalesce(F.col("_nearest.cluster_id"), F.lit(-1)).cast("int"))
            .withColumn("distance", F.col("_nearest.distance"))
            .drop("_nearest"))
