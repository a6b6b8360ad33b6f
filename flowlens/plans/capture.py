"""Jobs over delivered capture files: descriptor, lenient scan, ingestion and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.common import DESCRIPTOR, LINES, MANIFEST, dataset_dir
from flowlens.sources import capture as cap
from flowlens.sources.descriptor import descriptor_columns, parse_descriptor, read_descriptor_text
from flowlens.sources.tables import read_table


def _columns(spark: SparkSession, root: str):
    return descriptor_columns(read_table(spark, root, DESCRIPTOR))


def parse_field_specs(spark: SparkSession, root: str) -> DataFrame:
    """The ordered, typed columns of the capture files (label last)."""
    return parse_descriptor(read_table(spark, root, DESCRIPTOR))


PARSE_FIELD_SPECS_SQL = r"""
WITH l AS (
  SELECT line_no, spec FROM field_specs
  WHERE line_no > 1 AND regexp_replace(spec, '^\s+|\s+$', '', 'g') <> ''
),
p AS (
  SELECT line_no,
         regexp_replace(CASE WHEN strpos(spec, ':') > 0 THEN substr(spec, 1, strpos(spec, ':') - 1) ELSE spec END,
                        '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(CASE WHEN strpos(spec, ':') > 0 THEN substr(spec, strpos(spec, ':') + 1) ELSE '' END,
                        '^[\s.]+|[\s.]+$', '', 'g') AS kind
  FROM l
),
c AS (
  SELECT (row_number() OVER (ORDER BY line_no))::INTEGER AS position, name, kind,
         CASE WHEN kind = 'continuous' THEN 'double' ELSE 'string' END AS data_type
  FROM p
)
SELECT * FROM c
UNION ALL
SELECT ((SELECT count(*) FROM c) + 1)::INTEGER, 'label', 'label', 'string'
"""


def scan_typed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty capture line typed leniently by descriptor position."""
    return cap.parse_lines_lenient(read_table(spark, root, LINES), _columns(spark, root))


def read_typed_csv(spark: SparkSession, data_path: str, descriptor_path: str) -> DataFrame:
    """Read headerless CSV text files typed by a descriptor text file (lenient rules)."""
    columns = descriptor_columns(read_descriptor_text(spark, descriptor_path))
    lines = spark.read.text(data_path).withColumnRenamed("value", "line")
    return cap.parse_lines_lenient(lines, columns, keep=())


# The capture-file columns in descriptor order with their types (used by the DuckDB statements).
CAPTURE_SQL_COLUMNS = [
    ("duration_s", "double"), ("protocol", "string"), ("service", "string"), ("conn_state", "string"),
    ("bytes_out", "double"), ("bytes_in", "double"), ("same_endpoint", "string"), ("wrong_frags", "double"),
    ("urgent_pkts", "double"), ("hot_events", "double"), ("failed_logins", "double"), ("logged_in", "string"),
    ("compromised_cnt", "double"), ("root_shell", "double"), ("su_tries", "double"), ("file_creates", "double"),
    ("shell_cnt", "double"), ("access_files", "double"), ("guest_login", "string"), ("host_conn_2s", "double"),
    ("srv_conn_2s", "double"), ("syn_err_rate", "double"), ("rej_rate", "double"), ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"), ("dst_host_conns", "double"), ("dst_host_srv_conns", "double"),
    ("dst_host_same_srv_rate", "double"),
]
_DEC = r"[+-]?[0-9]+(\.[0-9]+)?"


def _lenient_sql() -> str:
    cols = []
    for i, (name, kind) in enumerate(CAPTURE_SQL_COLUMNS):
        f = f"f[{i + 1}]"
        if kind == "double":
            cols.append(f"CASE WHEN regexp_full_match(trim({f}), '{_DEC}') THEN trim({f})::DOUBLE END AS {name}")
        else:
            cols.append(f"nullif({f}, '') AS {name}")
    n = len(CAPTURE_SQL_COLUMNS)
    cols.append(f"nullif(f[{n + 1}], '') AS label")
    return ",\n       ".join(cols)


SCAN_TYPED_CSV_SQL = f"""
WITH b AS (SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS body FROM record_lines),
s AS (SELECT file_id, line_no, string_split(body, ',') AS f FROM b WHERE body <> '')
SELECT file_id, line_no,
       {_lenient_sql()}
FROM s
"""


def _strict_sql() -> tuple[str, str]:
    cols, checks = [], []
    for i, (name, kind) in enumerate(CAPTURE_SQL_COLUMNS):
        f = f"trim(f[{i + 1}])"
        if kind == "double":
            cols.append(f"CASE WHEN regexp_full_match({f}, '{_DEC}') THEN {f}::DOUBLE END AS {name}")
            checks.append(f"coalesce(regexp_full_match({f}, '{_DEC}'), false)")
        else:
            cols.append(f"nullif({f}, '') AS {name}")
    n = len(CAPTURE_SQL_COLUMNS)
    cols.append(f"trim(nullif(trim(f[{n + 1}]), ''), '.') AS label")
    good = f"len(f) = {n + 1} AND " + " AND ".join(checks)
    return ",\n       ".join(cols), good


_STRICT_COLS, _STRICT_GOOD = _strict_sql()

STRICT_LINES_SQL = f"""
first AS (
  SELECT * FROM capture_files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_ts, file_id) = 1
),
s AS (
  SELECT file_id, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM record_lines
),
typed AS (
  SELECT file_id, line_no, {_STRICT_GOOD} AS good,
         {_STRICT_COLS}
  FROM s
)"""


def ingest_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Load each delivered file name once into the typed records table (bad lines to quarantine).

    Files already in the ledger are skipped, so a rerun after a stop loads only the rest and
    ends with the same tables.  Returns the typed records of all committed batches.
    """
    store = cap.CaptureStore(spark, dataset_dir(spark, root, "capture_ingest"))
    columns = _columns(spark, root)
    store.load(read_table(spark, root, MANIFEST), read_table(spark, root, LINES), columns)
    records = store.records()
    names = ["file_id", "line_no", *[c.name for c in columns]]
    if records is None:
        return cap.parse_lines_strict(read_table(spark, root, LINES).limit(0), columns).drop("reason")
    return records.select(*names)


INGEST_CAPTURE_FILES_SQL = f"""
WITH {STRICT_LINES_SQL}
SELECT * EXCLUDE (good) FROM typed
WHERE good AND file_id IN (SELECT file_id FROM first)
"""


def reconcile_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file against its manifest entry: declared, actual, good and bad lines."""
    manifest = read_table(spark, root, MANIFEST)
    parsed = cap.parse_lines_strict(read_table(spark, root, LINES), _columns(spark, root))
    per_file = parsed.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_lines"),
                                             F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"))
    flagged = cap.redelivery_flags(manifest)
    out = flagged.join(per_file, on="file_id", how="left")
    actual = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("bigint")
    good = F.coalesce(F.col("good_lines"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("declared_lines").isNull(), "unknown")
              .when(F.col("declared_lines") == actual, "ok")
              .when(F.col("declared_lines") > actual, "short")
              .otherwise("long"))
    return out.select("file_id", "file_name", "declared_lines", actual.alias("actual_lines"),
                      good.alias("good_lines"), (actual - good).alias("bad_lines"), status.alias("status"),
                      "is_redelivery")


RECONCILE_CAPTURE_FILES_SQL = f"""
WITH {STRICT_LINES_SQL},
per AS (SELECT file_id, count(*) AS actual_lines, count(*) FILTER (WHERE good) AS good_lines FROM typed GROUP BY 1),
m AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_ts, file_id) > 1 AS is_redelivery
  FROM capture_files
)
SELECT m.file_id, m.file_name, m.declared_lines, coalesce(per.actual_lines, 0) AS actual_lines,
       coalesce(per.good_lines, 0) AS good_lines,
       coalesce(per.actual_lines, 0) - coalesce(per.good_lines, 0) AS bad_lines,
       CASE WHEN m.declared_lines IS NULL THEN 'unknown'
            WHEN m.declared_lines = coalesce(per.actual_lines, 0) THEN 'ok'
            WHEN m.declared_lines > coalesce(per.actual_lines, 0) THEN 'short' ELSE 'long' END AS status,
       m.is_redelivery
FROM m LEFT JOIN per USING (file_id)
"""
