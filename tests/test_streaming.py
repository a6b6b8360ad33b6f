"""Streaming jobs on small made-up feeds: first arrival, restarts, lateness and windows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from flowlens.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

NUMERIC = ["duration_s", "bytes_in"]
CENTRES = [(0, [0.0, 0.0]), (1, [1e6, 1e6])]


def _mapping(spark):
    return spark.createDataFrame([(0, False), (1, False)], "cluster_id int, is_normal boolean")


def _template(spark, root):
    return spark.read.parquet(os.path.join(root, "conn_records.parquet"))


def _rows(spark, root, specs):
    """Made-up feed rows: copies of one real row with the given id, times and label."""
    base = _template(spark, root).where(F.col("duration_s").isNotNull() & F.col("bytes_in").isNotNull()).limit(1)
    base = base.drop("record_id", "start_ts", "ingest_ts", "label")
    specs_df = spark.createDataFrame(
        specs, "record_id long, start_ts timestamp_ntz, ingest_ts timestamp_ntz, label string")
    cols = _template(spark, root).columns
    return specs_df.crossJoin(base).select(*cols)


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_dedupe_keeps_first_arrival_across_restarts(spark, sf0001):
    folder, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "sink-", "ckpt-"))
    sink, ckpt = os.path.join(sink, "out"), os.path.join(ckpt, "c")
    h = dt.timedelta(hours=1)
    first = [(1, T0, T0 + 2 * h, "late_copy."), (1, T0, T0 + h, "first."), (2, T0, T0 + h, "normal.")]
    second = [(1, T0, T0 + 3 * h, "correction."), (3, T0, T0 + 3 * h, "normal.")]
    schema = _template(spark, sf0001).schema
    _land(_rows(spark, sf0001, first), folder)
    jobs.run(jobs.dedupe_stream(jobs.read_stream(spark, folder, schema), sink, ckpt))
    _land(_rows(spark, sf0001, second), folder)
    jobs.run(jobs.dedupe_stream(jobs.read_stream(spark, folder, schema), sink, ckpt))
    jobs.run(jobs.dedupe_stream(jobs.read_stream(spark, folder, schema), sink, ckpt))
    out = {r.record_id: r.label for r in jobs.read_deduped(spark, sink).collect()}
    assert out == {1: "first.", 2: "normal.", 3: "normal."}


def test_dedupe_judges_all_ids_of_a_partition_at_once(spark, sf0001):
    folder, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    h = dt.timedelta(hours=1)
    _land(_rows(spark, sf0001, [(i % 50, T0, T0 + (i // 50) * h, f"{i // 50}.") for i in range(200)]), folder)
    query = jobs.dedupe_stream(jobs.read_stream(spark, folder, _template(spark, sf0001).schema), f"{out}/sink", f"{out}/ckpt")
    jobs.run(query)
    assert "FlatMapGroupsInPandasWithState" not in query._jsq.explainInternal(False)
    assert sorted(tuple(r) for r in jobs.read_deduped(spark, f"{out}/sink").select("record_id", "label").collect()) == [
        (i, "0.") for i in range(50)]


def test_windowed_label_counts_drop_late_rows(spark, sf0001):
    folder, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "sink-", "ckpt-"))
    sink, ckpt = os.path.join(sink, "out"), os.path.join(ckpt, "c")
    m = dt.timedelta(minutes=1)
    rows = [
        (1, T0 + 5 * m, T0 + 6 * m, "normal."),
        (1, T0 + 5 * m, T0 + 6 * m, "normal."),          # exact re-delivery
        (2, T0 + 10 * m, T0 + 170 * m, "..normal"),      # late but within window end + 2 h
        (3, T0 + 20 * m, T0 + 181 * m, "normal."),       # beyond window end + 2 h: dropped
        (4, T0 + 30 * m, T0 + 31 * m, None),             # unlabelled
        (5, T0 + 70 * m, T0 + 71 * m, "probe."),
        (6, T0 + 3000 * m, T0 + 3000 * m, "normal."),    # moves event time forward
    ]
    schema = _template(spark, sf0001).schema
    _land(_rows(spark, sf0001, rows), folder)
    jobs.run(jobs.label_counts_stream(jobs.read_stream(spark, folder, schema), sink, ckpt))
    got = {(r.window_start, r.label): r.n for r in spark.read.parquet(sink).collect()}
    assert got == {(T0, "normal"): 2, (T0, None): 1, (T0 + dt.timedelta(hours=1), "probe"): 1}


def test_a_start_time_far_ahead_loses_no_other_rows_over_restarts(spark, sf0001):
    folder, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "sink-", "ckpt-"))
    sink, ckpt = os.path.join(sink, "out"), os.path.join(ckpt, "c")
    m, schema = dt.timedelta(minutes=1), _template(spark, sf0001).schema
    days = [[(1, T0 + 5 * m, T0 + 6 * m, "normal."), (2, T0 + 90000 * m, T0 + 7 * m, "normal.")],
            [(3, T0 + 8 * m, T0 + 9 * m, "normal.")],
            [(4, T0 + 3000 * m, T0 + 3000 * m, "normal.")],
            [(5, T0 + 3001 * m, T0 + 3001 * m, "normal.")]]
    for rows in days:
        _land(_rows(spark, sf0001, rows), folder)
        jobs.run(jobs.flagged_counts_stream(
            jobs.read_stream(spark, folder, schema), NUMERIC, CENTRES, _mapping(spark), sink, ckpt))
    got = spark.read.parquet(sink).collect()
    assert [(r.window_start, r.n, r.n_flagged) for r in got] == [(T0, 2, 2)]


def test_scoring_goes_on_after_a_restart(spark, sf0001):
    folder, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "sink-", "ckpt-"))
    sink, ckpt = os.path.join(sink, "out"), os.path.join(ckpt, "c")
    m, schema = dt.timedelta(minutes=1), _template(spark, sf0001).schema
    first = (1, T0, T0 + m, "normal.")
    for rows in [[first, first], [first, (1, T0, T0 + 2 * m, "probe."), (2, T0, T0 + 2 * m, "normal.")], []]:
        if rows:
            _land(_rows(spark, sf0001, rows), folder)
        jobs.run(jobs.score_stream(
            jobs.read_stream(spark, folder, schema), NUMERIC, CENTRES, _mapping(spark), sink, ckpt))
    got = sorted((r.record_id, r.ingest_ts, r.flag) for r in spark.read.parquet(sink).collect())
    assert got == [(1, T0 + m, 1.0), (1, T0 + 2 * m, 1.0), (2, T0 + 2 * m, 1.0)]


def test_capture_stream_loads_each_name_once(spark, sf0001):
    from flowlens.sources.capture import CaptureStore
    from flowlens.sources.descriptor import descriptor_columns
    manifest = spark.read.parquet(os.path.join(sf0001, "capture_files.parquet"))
    first = manifest.orderBy("received_ts", "file_id").limit(1)
    redelivered = first.select(
        (F.col("file_id") + 1_000_000).alias("file_id"), "sensor_id", "file_name",
        (F.col("received_ts") + F.expr("INTERVAL 1 HOUR")).alias("received_ts"), "declared_lines")
    lines = spark.read.parquet(os.path.join(sf0001, "record_lines.parquet"))
    copied = lines.join(first.select("file_id"), "file_id").withColumn("file_id", F.col("file_id") + 1_000_000)
    columns = descriptor_columns(spark.read.parquet(os.path.join(sf0001, "field_specs.parquet")))
    folder, store, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "store-", "ckpt-"))
    ckpt = os.path.join(ckpt, "c")
    all_lines = lines.unionByName(copied)
    _land(first, folder)
    jobs.run(jobs.ingest_capture_stream(jobs.read_stream(spark, folder, manifest.schema), all_lines, columns, store, ckpt))
    _land(redelivered, folder)
    jobs.run(jobs.ingest_capture_stream(jobs.read_stream(spark, folder, manifest.schema), all_lines, columns, store, ckpt))
    ledger = CaptureStore(spark, store).ledger().collect()
    assert [r.file_id for r in ledger] == [first.collect()[0].file_id]
    n_lines = lines.join(first.select("file_id"), "file_id").count()
    s = CaptureStore(spark, store)
    assert s.records().count() + s.quarantine().count() == n_lines
