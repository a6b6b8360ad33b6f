"""Saved k-means centres, one row per (model_name, cluster_id) with the centre as an array.

A model is small -- k centres of d values -- so it is loaded by name onto the driver and
compiled into column expressions; its size is checked before it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest model (centres x values) that is compiled into expressions.
MAX_MODEL_VALUES = 1_000_000


def load_centroids(centroid_sets: DataFrame, model_name: str,
                   max_values: int = MAX_MODEL_VALUES) -> list[tuple[int, list[float]]]:
    """Centres of one saved model as ``[(cluster_id, center), ...]`` ordered by id.

    Repeated rows of the same centre are copies and collapse to one.
    """
    rows = (centroid_sets.where(F.col("model_name") == F.lit(model_name))
            .select("cluster_id", "center").dropDuplicates(["cluster_id"])
            .orderBy("cluster_id").limit(max_values + 1).collect())
    if not rows:
        raise ValueError(f"no saved model named {model_name!r}")
    centres = [(int(r.cluster_id), [float(v) for v in r.center]) for r in rows]
    width = {len(c) for _, c in centres}
    if len(width) != 1:
        raise ValueError(f"model {model_name!r} has centres of different lengths: {sorted(width)}")
    if len(centres) * width.pop() > max_values:
        raise ValueError(f"model {model_name!r} is larger than {max_values} values")
    return centres
