"""Reproducible per-row draws from a hash of a seed and a row key.

A draw depends only on the seed and the key, so it never changes with partitioning,
row order or the other rows -- unlike ``randomSplit``, whose result depends on how the
input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def unit_draw(key: Column | str, seed: int) -> Column:
    """Uniform draw in [0, 1): the first 8 hex digits of md5('<seed>:<key>') over 2**32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)
