"""Capture-file jobs against DuckDB statements, plus resume and round-trip checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowlens.plans import capture
from flowlens.sources import capture as cap
from flowlens.sources.descriptor import Column, descriptor_columns
from oracle import assert_same, duck

CASES = [
    (capture.parse_field_specs, capture.PARSE_FIELD_SPECS_SQL),
    (capture.scan_typed_csv, capture.SCAN_TYPED_CSV_SQL),
    (capture.ingest_capture_files, capture.INGEST_CAPTURE_FILES_SQL),
    (capture.reconcile_capture_files, capture.RECONCILE_CAPTURE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_ingest_rerun_loads_nothing_new(spark, sf0001):
    first = capture.ingest_capture_files(spark, sf0001).count()
    again = capture.ingest_capture_files(spark, sf0001).count()
    assert first == again > 0


def test_lines_are_output_or_quarantined_never_both(spark, sf0001):
    store = cap.CaptureStore(spark, tempfile.mkdtemp(prefix="capture-"))
    cols = descriptor_columns(spark.read.parquet(os.path.join(sf0001, "field_specs.parquet")))
    store.load(spark.read.parquet(os.path.join(sf0001, "capture_files.parquet")),
               spark.read.parquet(os.path.join(sf0001, "record_lines.parquet")), cols)
    good = {(r.file_id, r.line_no) for r in store.records().select("file_id", "line_no").collect()}
    bad = {(r.file_id, r.line_no) for r in store.quarantine().select("file_id", "line_no").collect()}
    assert not good & bad
    loaded = {r.file_id for r in store.ledger().collect()}
    lines = spark.read.parquet(os.path.join(sf0001, "record_lines.parquet"))
    expected = {(r.file_id, r.line_no) for r in lines.collect() if r.file_id in loaded}
    assert good | bad == expected


def test_typed_csv_reader_on_files(spark):
    folder = tempfile.mkdtemp(prefix="typed-csv-")
    with open(os.path.join(folder, "names.txt"), "w") as fh:
        fh.write("normal,burst,fault.\nseconds: continuous.\nprotocol: symbolic.\n\nbytes_sent: continuous.\n")
    with open(os.path.join(folder, "data.csv"), "w") as fh:
        fh.write("0,tcp,181,normal.\n2,udp,1o5,normal.\nzz,icmp\n")
    df = capture.read_typed_csv(spark, os.path.join(folder, "data.csv"), os.path.join(folder, "names.txt"))
    assert df.columns == ["seconds", "protocol", "bytes_sent", "label"]
    rows = sorted(df.collect(), key=lambda r: str(r.protocol))
    assert [tuple(r) for r in rows] == [(None, "icmp", None, None), (0.0, "tcp", 181.0, "normal."),
                                        (2.0, "udp", None, "normal.")]


def test_a_file_whose_lines_come_later_is_loaded_later(spark, tmp_path):
    manifest = spark.createDataFrame(
        [(1, 1, "a.csv", "2026-03-02 00:00:00"), (2, 1, "b.csv", "2026-03-02 01:00:00")],
        "file_id long, sensor_id long, file_name string, received_ts string")
    lines = spark.createDataFrame([(1, 1, "5,x."), (2, 1, "7,y.\r")], "file_id long, line_no int, line string")
    columns = [Column(1, "n", "continuous", "double"), Column(2, "label", "symbolic", "string")]
    store = cap.CaptureStore(spark, str(tmp_path))
    assert store.load(manifest, lines.where("file_id = 1"), columns)
    assert store.load(manifest, lines.where("file_id = 1"), columns) is None
    assert store.load(manifest, lines, columns)
    assert sorted(r.n for r in store.records().collect()) == [5.0, 7.0]
