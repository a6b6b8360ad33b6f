"""Jobs over the raw connection feed: shape, quality, dedupe, merge and label cleaning."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.labels import anomaly_truth, clean_label as clean_label_expr, has_label
from flowlens.functions.vectors import argmax_of_columns
from flowlens.operators import records as rec
from flowlens.plans.common import dataset_dir, feed
from flowlens.sources.snapshots import SnapshotTable

# DuckDB statement computing the current version of every record; the other statements
# in the library reuse it as their first step.
CURRENT_RECORDS_SQL = """
cur AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingest_ts DESC) = 1
)"""


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows (duplicates included) and columns of the connection feed."""
    return rec.table_shape(feed(spark, root))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'conn_records')::INTEGER AS n_cols
FROM conn_records
"""


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the connection feed, in one scan."""
    return rec.column_null_profile(feed(spark, root))


COLUMN_NULL_PROFILE_SQL = """
WITH wide AS (SELECT count(*) - count(COLUMNS(*)) FROM conn_records),
long AS (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE n_null),
total AS (SELECT count(*) AS n_rows FROM conn_records)
SELECT column_name, n_rows, n_null::BIGINT AS n_null, n_null / n_rows AS null_share
FROM long, total
"""


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Record ids delivered more than once: copies versus corrections."""
    return rec.duplicate_record_report(feed(spark, root))


DUPLICATE_RECORD_REPORT_SQL = """
SELECT record_id, count(*) AS n_rows, count(DISTINCT ingest_ts) AS n_versions,
       count(DISTINCT label) AS n_labels, min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts
FROM conn_records GROUP BY record_id HAVING count(*) > 1
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late records reach the feed, per start day and lateness bucket."""
    return rec.late_arrival_report(feed(spark, root))


LATE_ARRIVAL_REPORT_SQL = """
WITH lags AS (
  SELECT CAST(start_ts AS DATE) AS start_date,
         date_diff('microsecond', start_ts, ingest_ts) AS lag_us
  FROM conn_records
)
SELECT start_date,
       CASE WHEN lag_us < 0 THEN 'early' WHEN lag_us < 300000000 THEN 'on_time'
            WHEN lag_us < 3600000000 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS n, floor(max(lag_us) / 1000000)::BIGINT AS max_lag_s
FROM lags GROUP BY 1, 2
"""


def clean_label(spark: SparkSession, root: str) -> DataFrame:
    """Current records with the raw label and the label stripped of surrounding dots."""
    cur = rec.current_records(feed(spark, root))
    return cur.select("record_id", F.col("label").alias("label_raw"), clean_label_expr("label").alias("label"))


CLEAN_LABEL_SQL = f"""
WITH {CURRENT_RECORDS_SQL}
SELECT record_id, label AS label_raw, trim(label, '.') AS label FROM cur
"""


def filter_by_label(spark: SparkSession, root: str, value: str = "port_walk") -> DataFrame:
    """Current records of one class; the value is compared as a column literal, never spliced."""
    cur = rec.with_clean_label(rec.current_records(feed(spark, root)))
    return cur.where(F.col("label") == F.lit(value)).select("record_id", "label", "start_ts", "dst_addr")


FILTER_BY_LABEL_SQL = f"""
WITH {CURRENT_RECORDS_SQL}
SELECT record_id, trim(label, '.') AS label, start_ts, dst_addr FROM cur
WHERE trim(label, '.') = 'port_walk'
"""


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    """Ground truth of anomaly detection per labelled current record."""
    cur = rec.with_clean_label(rec.current_records(feed(spark, root)))
    return cur.where(has_label("label")).select("record_id", anomaly_truth("label").alias("is_anomaly"))


BINARIZE_LABEL_SQL = f"""
WITH {CURRENT_RECORDS_SQL}
SELECT record_id, CASE WHEN trim(label, '.') = 'normal' THEN 0.0 ELSE 1.0 END::DOUBLE AS is_anomaly
FROM cur WHERE label IS NOT NULL AND trim(label, '.') <> ''
"""

# The five rate columns used as a stand-in mixture for the dominant-position operator.
MIXTURE_COLUMNS = ["syn_err_rate", "rej_rate", "same_srv_rate", "diff_srv_rate", "dst_host_same_srv_rate"]


def dominant_topic(spark: SparkSession, root: str) -> DataFrame:
    """Position of the largest share of a mixture, here the five rate columns of a record."""
    cur = rec.current_records(feed(spark, root)).where(rec.no_null(MIXTURE_COLUMNS))
    return cur.select("record_id", argmax_of_columns(MIXTURE_COLUMNS).alias("dominant"))


DOMINANT_TOPIC_SQL = f"""
WITH {CURRENT_RECORDS_SQL}
SELECT record_id,
       (list_position(list_value(syn_err_rate, rej_rate, same_srv_rate, diff_srv_rate, dst_host_same_srv_rate),
                      greatest(syn_err_rate, rej_rate, same_srv_rate, diff_srv_rate, dst_host_same_srv_rate)) - 1)::INTEGER
         AS dominant
FROM cur
WHERE syn_err_rate IS NOT NULL AND rej_rate IS NOT NULL AND same_srv_rate IS NOT NULL
  AND diff_srv_rate IS NOT NULL AND dst_host_same_srv_rate IS NOT NULL
"""


def quarantine_invalid_records(spark: SparkSession, root: str) -> DataFrame:
    """Validate current records before modelling.

    Valid rows go to the modelling table and invalid ones, with their reason, to the
    quarantine table; each run commits a new version of both.  Returns the verdict per record.
    """
    checked = rec.validate_records(feed(spark, root))
    run_id = uuid.uuid4().hex
    good = checked.where(F.col("is_valid")).drop("is_valid", "reason")
    bad = checked.where(~F.col("is_valid"))
    SnapshotTable(spark, dataset_dir(spark, root, "modelling_records")).commit(good, run_id)
    SnapshotTable(spark, dataset_dir(spark, root, "quarantined_records")).commit(bad, run_id)
    return checked.select("record_id", "is_valid", "reason")


QUARANTINE_INVALID_RECORDS_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
v AS (
  SELECT record_id,
    CASE
      WHEN duration_s IS NULL OR bytes_out IS NULL OR bytes_in IS NULL OR wrong_frags IS NULL
        OR urgent_pkts IS NULL OR hot_events IS NULL OR failed_logins IS NULL OR compromised_cnt IS NULL
        OR root_shell IS NULL OR su_tries IS NULL OR file_creates IS NULL OR shell_cnt IS NULL
        OR access_files IS NULL OR host_conn_2s IS NULL OR srv_conn_2s IS NULL OR syn_err_rate IS NULL
        OR rej_rate IS NULL OR same_srv_rate IS NULL OR diff_srv_rate IS NULL OR dst_host_conns IS NULL
        OR dst_host_srv_conns IS NULL OR dst_host_same_srv_rate IS NULL THEN 'null_numeric'
      WHEN least(duration_s, bytes_out, bytes_in, wrong_frags, urgent_pkts, hot_events, failed_logins,
                 compromised_cnt, root_shell, su_tries, file_creates, shell_cnt, access_files,
                 host_conn_2s, srv_conn_2s, syn_err_rate, rej_rate, same_srv_rate, diff_srv_rate,
                 dst_host_conns, dst_host_srv_conns, dst_host_same_srv_rate) < 0 THEN 'negative_numeric'
      WHEN label IS NULL OR trim(label, '.') = '' THEN 'unlabelled'
    END AS reason
  FROM cur
)
SELECT record_id, reason IS NULL AS is_valid, reason FROM v
"""


def upsert_connection_records(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the curated table, one batch per ingest week, and return it.

    Each batch is committed with its id and a fingerprint of its rows, so a rerun (or a
    resumed run after a stop) skips what is already merged, and a week that has grown since
    is merged again.
    """
    data = feed(spark, root)
    table = SnapshotTable(spark, dataset_dir(spark, root, "curated_records"))
    week = F.date_trunc("week", F.col("ingest_ts")).cast("date")
    weeks = (data.withColumn("_week", week).groupBy("_week")
             .agg(F.struct(rec.fingerprint()).alias("rows")).orderBy("_week").collect())
    done = table.committed_batches()
    for start, (rows,) in weeks:
        batch_id = f"ingest-week-{start}-{rows}"
        if batch_id in done:
            continue
        # A range of ingest_ts, so that Parquet can skip the other weeks.
        first, last = (F.lit(day).cast("timestamp_ntz") for day in (start, start + timedelta(days=7)))
        in_week = (F.col("ingest_ts") >= first) & (F.col("ingest_ts") < last)
        merged = rec.merge_latest(table.read(data.schema), data.where(in_week))
        table.commit(merged, batch_id)
    result = table.read(data.schema)
    return result if result is not None else data.limit(0)


UPSERT_CONNECTION_RECORDS_SQL = f"""
WITH {CURRENT_RECORDS_SQL}
SELECT * FROM cur
"""
