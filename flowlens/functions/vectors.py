"""Distances to a small set of fixed centres, and positions of maxima.

Assigning a row to the nearest of k centres costs rows x k x d arithmetic.  Written as SQL
arithmetic this becomes one enormous generated method that the JVM refuses to compile, so
the distances are computed by an Arrow-batched pandas UDF: each task receives column
batches of the numeric features and does the k x d work with numpy, vectorised over the
rows of the batch.  The centres travel with the function (their size is checked when they
are loaded).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

NEAREST_SCHEMA = "cluster_id int, distance double"


def nearest_kernel(centres: np.ndarray, ids: np.ndarray, decimals: int = 9):
    """Build ``f(x) -> (cluster ids, unrounded squared distances)`` for a row matrix ``x``.

    Squared Euclidean distances sum their terms in column order.  They are compared after
    rounding to ``decimals`` places; ``argmin`` keeps the first of equal values and centres
    are ordered by id, so ties go to the lowest id.  The returned function is a closure over
    numpy only, so it ships to Python workers by value.
    """
    def run(x):
        acc = np.zeros((x.shape[0], centres.shape[0]))
        for j in range(x.shape[1]):
            diff = x[:, j:j + 1] - centres[None, :, j]
            acc += diff * diff
        pick = np.argmin(np.round(acc, decimals), axis=1)
        return ids[pick], acc[np.arange(acc.shape[0]), pick]
    return run


def nearest_center(columns: Sequence[str], centres: Sequence[tuple[int, Sequence[float]]],
                   decimals: int = 9) -> Column:
    """Struct ``(cluster_id, distance)`` of the nearest centre to the row's ``columns``."""
    if not centres:
        raise ValueError("no centres to assign to")
    ordered = sorted(centres, key=lambda t: t[0])
    ids = np.array([int(cid) for cid, _ in ordered], dtype=np.int32)
    matrix = np.array([list(c) for _, c in ordered], dtype=np.float64)
    if matrix.shape[1] != len(columns):
        raise ValueError(f"centres have {matrix.shape[1]} values for {len(columns)} columns")
    kernel = nearest_kernel(matrix, ids, decimals)

    @F.pandas_udf(NEAREST_SCHEMA)
    def _nearest(features: pd.DataFrame) -> pd.DataFrame:
        cid, dist = kernel(features.to_numpy(dtype=np.float64))
        return pd.DataFrame({"cluster_id": cid, "distance": dist})

    return _nearest(F.struct(*[F.col(c).cast("double").alias(c) for c in columns]))


def argmax_position(values: Column | str) -> Column:
    """0-based position of the largest array element, the first one on ties."""
    a = F.col(values) if isinstance(values, str) else values
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def argmax_of_columns(columns: Sequence[str]) -> Column:
    """0-based position of the largest of ``columns``, the first one on ties."""
    return argmax_position(F.array(*[F.col(c) for c in columns]))


def largest_deviations(columns: Sequence[str], usual: Sequence[tuple[float | None, float | None]], n: int) -> Column:
    """The ``n`` columns farthest from their usual values, as an array of (name, deviation), farthest first.

    ``usual`` holds the mean and standard deviation of each column. A column that never varies has
    deviation 0. Distances are compared after rounding to 9 places, ties in column order. Null
    without means.
    """
    if any(mean is None for mean, _ in usual):
        return F.lit(None).cast("array<struct<name:string,deviation:double>>")
    found = []
    for i, (column, (mean, spread)) in enumerate(zip(columns, usual)):
        deviation = (F.col(column) - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0)
        found.append(F.struct((-F.round(F.abs(deviation), 9)).alias("order"), F.lit(i).alias("i"),
                              F.lit(column).alias("name"), deviation.alias("deviation")))
    return F.transform(F.slice(F.array_sort(F.array(*found)), 1, n), lambda d: F.struct(
        d["name"].alias("name"), d["deviation"].alias("deviation")))
