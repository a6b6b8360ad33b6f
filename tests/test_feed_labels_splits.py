"""Feed, label and split jobs against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from flowlens.plans import feed, labels, splits
from oracle import assert_same, duck

CASES = [
    (feed.table_shape, feed.TABLE_SHAPE_SQL),
    (feed.column_null_profile, feed.COLUMN_NULL_PROFILE_SQL),
    (feed.duplicate_record_report, feed.DUPLICATE_RECORD_REPORT_SQL),
    (feed.late_arrival_report, feed.LATE_ARRIVAL_REPORT_SQL),
    (feed.clean_label, feed.CLEAN_LABEL_SQL),
    (feed.filter_by_label, feed.FILTER_BY_LABEL_SQL),
    (feed.binarize_label, feed.BINARIZE_LABEL_SQL),
    (feed.dominant_topic, feed.DOMINANT_TOPIC_SQL),
    (feed.quarantine_invalid_records, feed.QUARANTINE_INVALID_RECORDS_SQL),
    (feed.upsert_connection_records, feed.UPSERT_CONNECTION_RECORDS_SQL),
    (labels.label_dictionary, labels.LABEL_DICTIONARY_SQL),
    (labels.label_distribution, labels.LABEL_DISTRIBUTION_SQL),
    (labels.encode_label, labels.ENCODE_LABEL_SQL),
    (labels.top_labels, labels.TOP_LABELS_SQL),
    (labels.unknown_label_report, labels.UNKNOWN_LABEL_REPORT_SQL),
    (labels.label_category_daily_counts, labels.LABEL_CATEGORY_DAILY_COUNTS_SQL),
    (labels.label_dictionary_upsert, labels.LABEL_DICTIONARY_UPSERT_SQL),
    (labels.sensor_label_mix_shift, labels.SENSOR_LABEL_MIX_SHIFT_SQL),
    (splits.random_split, splits.RANDOM_SPLIT_SQL),
    (splits.stratified_split, splits.STRATIFIED_SPLIT_SQL),
    (splits.split_summary, splits.SPLIT_SUMMARY_SQL),
    (splits.stratified_sample_records, splits.STRATIFIED_SAMPLE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_upsert_rerun_leaves_the_table_unchanged(spark, sf0001):
    first = sorted(tuple(r) for r in feed.upsert_connection_records(spark, sf0001).collect())
    again = sorted(tuple(r) for r in feed.upsert_connection_records(spark, sf0001).collect())
    assert first == again


def test_dictionary_upsert_rerun_keeps_keys(spark, sf0001):
    first = {r.label: (r.label_key, r.first_run) for r in labels.label_dictionary_upsert(spark, sf0001).collect()}
    again = {r.label: (r.label_key, r.first_run) for r in labels.label_dictionary_upsert(spark, sf0001).collect()}
    assert first == again
    keys = sorted(k for k, _ in first.values())
    assert keys == [float(i) for i in range(len(keys))]
