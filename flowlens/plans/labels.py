"""Jobs that number, count and report the class labels of current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import labels as lab
from flowlens.operators import monitoring as mon
from flowlens.operators import records as rec
from flowlens.plans.common import CATALOG, dataset_dir, dictionary_for, feed, labelled_current
from flowlens.plans.feed import CURRENT_RECORDS_SQL
from flowlens.sources.snapshots import SnapshotTable
from flowlens.sources.tables import read_table

# DuckDB statement for the label dictionary: normal first, then by descending count and label.
DICTIONARY_SQL = """
lab AS (
  SELECT trim(label, '.') AS label, count(*) AS n FROM cur
  WHERE label IS NOT NULL AND trim(label, '.') <> '' GROUP BY 1
),
dict AS (
  SELECT label, n,
         (row_number() OVER (ORDER BY CASE WHEN label = 'normal' THEN 0 ELSE 1 END, n DESC, label) - 1)::DOUBLE
           AS label_key
  FROM lab
)"""


def label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense numeric keys for the classes, normal first; saved beside the models."""
    dictionary = dictionary_for(spark, root)
    SnapshotTable(spark, dataset_dir(spark, root, "label_dictionary")).commit(dictionary, "label_dictionary")
    return dictionary


LABEL_DICTIONARY_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {DICTIONARY_SQL}
SELECT label, label_key FROM dict
"""


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current records per class with its key."""
    labelled = labelled_current(spark, root).select("label")
    return lab.label_distribution(labelled, lab.label_dictionary(labelled))


LABEL_DISTRIBUTION_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {DICTIONARY_SQL}
SELECT label, label_key, n FROM dict
"""


def encode_label(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled current record with its class key."""
    labelled = labelled_current(spark, root).select("record_id", "label")
    return lab.encode_label(labelled, lab.label_dictionary(labelled.select("label"))).select(
        "record_id", "label", "label_key")


ENCODE_LABEL_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {DICTIONARY_SQL}
SELECT c.record_id, d.label, d.label_key FROM cur c JOIN dict d ON trim(c.label, '.') = d.label
"""


def top_labels(spark: SparkSession, root: str) -> DataFrame:
    """The 23 most frequent classes with keys and counts."""
    return lab.top_labels(label_distribution(spark, root), 23)


TOP_LABELS_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {DICTIONARY_SQL}
SELECT (row_number() OVER (ORDER BY n DESC, label))::INTEGER AS rank, label, label_key, n
FROM dict ORDER BY n DESC, label LIMIT 23
"""


def unknown_label_report(spark: SparkSession, root: str) -> DataFrame:
    """Classes in the traffic that the class catalogue does not know."""
    labelled = labelled_current(spark, root).select("label", "start_ts")
    return lab.unknown_label_report(labelled, read_table(spark, root, CATALOG))


UNKNOWN_LABEL_REPORT_SQL = f"""
WITH {CURRENT_RECORDS_SQL}
SELECT trim(label, '.') AS label, count(*) AS n, min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts
FROM cur
WHERE label IS NOT NULL AND trim(label, '.') <> ''
  AND trim(label, '.') NOT IN (SELECT label FROM label_catalog)
GROUP BY 1
"""


def label_category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current records per start date and attack category."""
    cur = rec.with_clean_label(rec.current_records(feed(spark, root))).select("start_ts", "label")
    return lab.label_category_daily_counts(cur, read_table(spark, root, CATALOG))


LABEL_CATEGORY_DAILY_COUNTS_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
c AS (SELECT CAST(start_ts AS DATE) AS start_date, nullif(trim(label, '.'), '') AS clean FROM cur)
SELECT start_date,
       CASE WHEN clean IS NULL THEN 'unlabelled' ELSE coalesce(k.category, 'uncatalogued') END AS category,
       count(*) AS n
FROM c LEFT JOIN label_catalog k ON k.label = c.clean
GROUP BY 1, 2
"""


def sensor_label_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """Which sensor starts seeing a new attack family: daily category shares against its first week."""
    labelled = labelled_current(spark, root).select("sensor_id", "start_ts", "label")
    return mon.label_mix_shift(labelled, read_table(spark, root, CATALOG))


SENSOR_LABEL_MIX_SHIFT_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
l AS (
  SELECT sensor_id, CAST(start_ts AS DATE) AS start_date,
         CASE WHEN trim(c.label, '.') <> 'normal' THEN coalesce(k.category, 'uncatalogued') END AS category
  FROM cur c LEFT JOIN label_catalog k ON k.label = trim(c.label, '.')
  WHERE c.label IS NOT NULL AND trim(c.label, '.') <> ''
),
b AS (SELECT *, start_date < min(start_date) OVER (PARTITION BY sensor_id) + 7 AS early FROM l),
days AS (SELECT sensor_id, start_date, count(*) AS total FROM b GROUP BY 1, 2),
pairs AS (
  SELECT d.sensor_id, d.start_date, x.category, any_value(d.total) AS total,
         count(*) FILTER (WHERE x.start_date = d.start_date) AS n, count(*) FILTER (WHERE x.early) AS early_n
  FROM days d JOIN b x ON x.sensor_id IS NOT DISTINCT FROM d.sensor_id AND (x.early OR x.start_date = d.start_date)
  WHERE x.category IS NOT NULL GROUP BY 1, 2, 3
),
e AS (SELECT sensor_id, count(*) AS early_total FROM b WHERE early GROUP BY 1)
SELECT p.sensor_id, p.start_date, p.category, n, n / total AS share, early_n / early_total AS baseline_share,
       n / total - early_n / early_total AS diff, n > 0 AND early_n = 0 AS is_new
FROM pairs p JOIN e ON e.sensor_id IS NOT DISTINCT FROM p.sensor_id
"""

RUN_ONE_CUTOFF = "2026-03-16 00:00:00"


def _run_counts(feed_rows: DataFrame) -> list[tuple[str, int]]:
    labelled = rec.with_clean_label(rec.current_records(feed_rows)).where(F.col("label") != "")
    return lab.collect_label_counts(labelled.where(F.col("label").isNotNull()).select("label"))


def label_dictionary_upsert(spark: SparkSession, root: str, cutoff: str = RUN_ONE_CUTOFF) -> DataFrame:
    """Keep class keys stable across runs.

    Run 1 numbers the classes of records ingested before ``cutoff``; run 2 covers the whole
    feed, keeps every existing key and appends new classes after the largest one.  The
    dictionary is committed after each run, and a run is repeated only when its rows have changed.
    """
    data = feed(spark, root)
    store = SnapshotTable(spark, dataset_dir(spark, root, "label_dictionary_runs"))
    schema = "label string, label_key double, first_run int"
    runs = [("run-1", 1, data.where(F.col("ingest_ts") < F.to_timestamp_ntz(F.lit(cutoff)))),
            ("run-2", 2, data)]
    for name, number, rows in runs:
        batch_id = f"{name}-{rows.agg(rec.fingerprint()).first()[0]}"
        if batch_id in store.committed_batches():
            continue
        previous = store.read()
        existing = [] if previous is None else [(r.label, float(r.label_key), int(r.first_run))
                                                  for r in previous.collect()]
        keys = lab.extend_dictionary([(l, k) for l, k, _ in existing], _run_counts(rows))
        first = {l: f for l, _, f in existing}
        out = [(l, k, first.get(l, number)) for l, k in keys]
        store.commit(spark.createDataFrame(out, schema).coalesce(1), batch_id)
    return store.read()


LABEL_DICTIONARY_UPSERT_SQL = """
WITH cur1 AS (
  SELECT * FROM conn_records WHERE ingest_ts < TIMESTAMP '2026-03-16 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingest_ts DESC) = 1
),
lab1 AS (
  SELECT trim(label, '.') AS label, count(*) AS n FROM cur1
  WHERE label IS NOT NULL AND trim(label, '.') <> '' GROUP BY 1
),
dict1 AS (
  SELECT label, (row_number() OVER (ORDER BY CASE WHEN label = 'normal' THEN 0 ELSE 1 END, n DESC, label) - 1)::DOUBLE
           AS label_key
  FROM lab1
),
cur2 AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingest_ts DESC) = 1
),
lab2 AS (
  SELECT trim(label, '.') AS label, count(*) AS n FROM cur2
  WHERE label IS NOT NULL AND trim(label, '.') <> '' GROUP BY 1
),
new2 AS (
  SELECT label, (SELECT max(label_key) FROM dict1) + row_number() OVER (ORDER BY n DESC, label) AS label_key
  FROM lab2 WHERE label NOT IN (SELECT label FROM dict1)
)
SELECT label, label_key, 1 AS first_run FROM dict1
UNION ALL
SELECT label, label_key::DOUBLE, 2 AS first_run FROM new2
"""
