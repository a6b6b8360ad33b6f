"""Resumable merges over a feed that grows between runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flowlens.operators.records import current_records
from flowlens.plans import feed, labels


def _deliver(rows, root) -> str:
    rows.write.mode("overwrite").parquet(os.path.join(root, "conn_records.parquet"))
    return str(root)


def test_rows_that_arrive_later_in_a_merged_week_are_merged_too(spark, sf0001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf0001, "conn_records.parquet"))
    first_part = rows.where(F.col("ingest_ts") < F.lit("2026-03-18 12:00:00").cast("timestamp_ntz"))
    before = feed.upsert_connection_records(spark, _deliver(first_part, tmp_path)).count()
    after = feed.upsert_connection_records(spark, _deliver(rows, tmp_path))
    assert before < after.count() == rows.select("record_id").distinct().count()
    assert after.exceptAll(current_records(rows)).isEmpty()


def test_new_classes_get_keys_after_the_existing_ones(spark, sf0001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf0001, "conn_records.parquet"))
    before = {r.label: r.label_key for r in
              labels.label_dictionary_upsert(spark, _deliver(rows, tmp_path)).collect()}
    new = rows.limit(1).withColumn("record_id", F.lit(-1).cast("long")).withColumn("label", F.lit("made_up_class."))
    after = {r.label: r.label_key for r in
             labels.label_dictionary_upsert(spark, _deliver(rows.union(new), tmp_path)).collect()}
    assert after == before | {"made_up_class": max(before.values()) + 1}
