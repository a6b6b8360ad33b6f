"""Jobs that split and sample the modelling rows reproducibly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import splits as sp
from flowlens.operators.records import modelling_rows
from flowlens.plans.common import SPLIT_SEED, TRAIN_FRACTION, feed, labelled_current, split_modelling_rows
from flowlens.plans.feed import CURRENT_RECORDS_SQL

# DuckDB statement for the modelling rows: labelled current records with every numeric present.
MODELLING_SQL = """
m AS (
  SELECT *, trim(label, '.') AS clean,
         ('0x' || substr(md5('42:' || record_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS draw
  FROM cur
  WHERE label IS NOT NULL AND trim(label, '.') <> ''
    AND duration_s IS NOT NULL AND bytes_out IS NOT NULL AND bytes_in IS NOT NULL AND wrong_frags IS NOT NULL
    AND urgent_pkts IS NOT NULL AND hot_events IS NOT NULL AND failed_logins IS NOT NULL
    AND compromised_cnt IS NOT NULL AND root_shell IS NOT NULL AND su_tries IS NOT NULL
    AND file_creates IS NOT NULL AND shell_cnt IS NOT NULL AND access_files IS NOT NULL
    AND host_conn_2s IS NOT NULL AND srv_conn_2s IS NOT NULL AND syn_err_rate IS NOT NULL
    AND rej_rate IS NOT NULL AND same_srv_rate IS NOT NULL AND diff_srv_rate IS NOT NULL
    AND dst_host_conns IS NOT NULL AND dst_host_srv_conns IS NOT NULL AND dst_host_same_srv_rate IS NOT NULL
),
ms AS (SELECT *, CASE WHEN draw >= 0.9 THEN 'test' ELSE 'train' END AS split FROM m)"""


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Modelling rows split 90/10 by a hash of the record id (seed 42)."""
    return split_modelling_rows(spark, root).select("record_id", "draw", "split")


RANDOM_SPLIT_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL}
SELECT record_id, draw, split FROM ms
"""


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Each class split 90/10 by its own threshold, in a single scan of the modelling rows."""
    rows = modelling_rows(feed(spark, root))
    return sp.stratified_split(rows, "label", TRAIN_FRACTION, seed=SPLIT_SEED).select("record_id", "label", "split")


STRATIFIED_SPLIT_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL}
SELECT record_id, clean AS label, split FROM ms
"""


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """How each class is divided between train and test."""
    return sp.split_summary(stratified_split(spark, root))


SPLIT_SUMMARY_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL}
SELECT clean AS label, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE split = 'test') / count(*) AS test_share
FROM ms GROUP BY 1
"""


def stratified_sample_records(spark: SparkSession, root: str) -> DataFrame:
    """A class-balanced sample of labelled records, at most about 1,000 per class (seed 7)."""
    labelled = labelled_current(spark, root).select("record_id", "label")
    return sp.stratified_sample(labelled, per_label=1000, seed=7).select("record_id", "label")


STRATIFIED_SAMPLE_RECORDS_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
l AS (SELECT record_id, trim(label, '.') AS label FROM cur WHERE label IS NOT NULL AND trim(label, '.') <> ''),
c AS (SELECT label, count(*) AS n_l FROM l GROUP BY 1)
SELECT l.record_id, l.label FROM l JOIN c USING (label)
WHERE ('0x' || substr(md5('7:' || l.record_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < least(1.0, 1000.0 / c.n_l)
"""
