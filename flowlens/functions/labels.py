"""Expressions over the class label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL_LABEL = "normal"


def clean_label(col: Column | str) -> Column:
    """Strip every leading and trailing '.'; inner dots, case and spaces stay.

    A null stays null and a value made only of dots becomes ''.  Cleaning twice
    gives the same result as cleaning once.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit("."))


def has_label(clean: Column | str) -> Column:
    """True when a cleaned label is present (not null and not empty)."""
    c = F.col(clean) if isinstance(clean, str) else clean
    return c.isNotNull() & (c != F.lit(""))


def anomaly_truth(clean: Column | str, normal: str = NORMAL_LABEL) -> Column:
    """Ground truth of anomaly detection: 0.0 for the normal class, 1.0 for any other."""
    c = F.col(clean) if isinstance(clean, str) else clean
    return F.when(c == F.lit(normal), F.lit(0.0)).otherwise(F.lit(1.0))
