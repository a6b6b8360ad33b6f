"""Record-level operators: current versions, modelling rows and data-quality reports.

The connection feed delivers some records more than once: exact re-deliveries (same
``record_id`` and ``ingest_ts``) and corrections (same ``record_id``, later ``ingest_ts``).
The *current* record is the latest delivery of each id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.labels import clean_label, has_label
from flowlens.sources.tables import KEY_COLUMN, feature_layout


def current_records(feed: DataFrame, key: str = KEY_COLUMN, order: str = "ingest_ts") -> DataFrame:
    """Keep, per ``key``, the row with the latest ``order`` value.

    Rows equal in both columns are copies, so which copy survives does not matter.  The
    plan is one shuffle on ``key`` plus a sort within partitions.  Rows are dealt by ``key``
    before they are sorted: a piece of a compressed file holds millions of rows, and sorting
    those would take gigabytes in one task.  Columns not used downstream are pruned by the
    optimizer before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (feed.repartition(F.col(key)).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def with_clean_label(df: DataFrame, raw: str = "label", out: str = "label") -> DataFrame:
    """Replace (or add) ``out`` with the cleaned label, keeping the raw value as ``label_raw``."""
    if raw == out:
        df = df.withColumn("label_raw", F.col(raw))
        raw = "label_raw"
    return df.withColumn(out, clean_label(raw))


def no_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def modelling_rows(feed: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """Current records with a clean label and no null numeric feature.

    ``label`` holds the cleaned label and ``label_raw`` the delivered one.
    """
    numeric = list(numeric) if numeric is not None else list(feature_layout(feed).numeric)
    cur = with_clean_label(current_records(feed))
    return cur.where(has_label("label") & no_null(numeric))


def scoring_rows(feed: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """Current records with no null numeric feature, labelled or not."""
    numeric = list(numeric) if numeric is not None else list(feature_layout(feed).numeric)
    return current_records(feed).where(no_null(numeric))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows (duplicates included) and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Nulls per column in one pass: one row per column with n_rows, n_null, null_share.

    An empty string is a value, not a null.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __null_{i}" for i, c in enumerate(df.columns))
    long = wide.selectExpr("__n AS n_rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, n_null)")
    return long.select(
        "column_name", "n_rows", F.col("n_null").cast("bigint").alias("n_null"),
        F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double")).alias("null_share"))


def duplicate_record_report(feed: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Ids delivered more than once, separating exact re-deliveries from corrections.

    ``n_versions`` counts distinct ingest times (1 means only exact re-deliveries) and
    ``n_labels`` the distinct non-null raw labels.
    """
    return (feed.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("ingest_ts").alias("n_versions"),
                 F.countDistinct("label").alias("n_labels"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts"))
            .where(F.col("n_rows") > 1))


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Rows per start day and lateness bucket, with the largest lag in whole seconds.

    lag = ingest_ts - start_ts; 'early' below 0, 'on_time' under 5 minutes, 'late' under
    an hour, else 'very_late'.
    """
    lag_us = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("ingest_ts"))
    bucket = (F.when(lag_us < 0, "early")
              .when(lag_us < 5 * 60 * 1_000_000, "on_time")
              .when(lag_us < 3600 * 1_000_000, "late")
              .otherwise("very_late"))
    return (feed.select(F.to_date("start_ts").alias("start_date"), bucket.alias("bucket"),
                        lag_us.alias("lag_us"))
            .groupBy("start_date", "bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.max("lag_us").alias("max_lag_us"))
            .select("start_date", "bucket", "n",
                    F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s")))


def validation_reason(numeric: Sequence[str], clean: str = "label") -> Column:
    """First failing rule of a record, or null: null_numeric, negative_numeric, unlabelled."""
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for c in numeric:
        any_null = any_null | F.col(c).isNull()
        any_negative = any_negative | (F.col(c) < 0)
    return (F.when(any_null, "null_numeric")
            .when(any_negative, "negative_numeric")
            .when(~has_label(clean), "unlabelled"))


def validate_records(feed: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """Current records with ``is_valid`` and ``reason`` (null when valid) added."""
    numeric = list(numeric) if numeric is not None else list(feature_layout(feed).numeric)
    cur = with_clean_label(current_records(feed))
    reason = validation_reason(numeric)
    return cur.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def fingerprint() -> Column:
    """An aggregate that changes with the rows it covers, whatever their order."""
    return F.concat_ws("-", F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("*"), F.lit(2**31 - 1))))


def merge_latest(existing: DataFrame | None, batch: DataFrame, key: str = KEY_COLUMN,
                 order: str = "ingest_ts") -> DataFrame:
    """Merge a batch into a keyed table: a row replaces the stored one only if it is later.

    The result does not depend on the order or number of batches, and merging the same
    batch twice changes nothing, because it is always "latest per key" over the union.
    """
    union = batch if existing is None else existing.unionByName(batch)
    return current_records(union, key, order)
