"""Typed reading of headerless CSV capture lines, lenient and strict, and file ingestion.

Lines are split and typed with column expressions (``split``, ``rlike``, ``cast``), so
parsing runs in generated JVM code on every executor.  Two readers share the rules:

* lenient (``parse_lines_lenient``): binds fields by position like a schema-typed CSV read
  in permissive mode; a bad number or a missing field becomes null and the line is kept;
* strict (``parse_lines_strict``): a line is good only with exactly the declared number of
  fields and every continuous field a plain decimal; the others get a reason for quarantine.

Ingestion loads each delivered file name once and records every loaded batch in a commit
log, so a stopped run can be repeated and ends with the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import path_exists
from flowlens.sources.descriptor import Column

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _without_cr(line: SparkColumn) -> SparkColumn:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _field(fields: SparkColumn, i: int) -> SparkColumn:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, i)


def _number(text: SparkColumn) -> SparkColumn:
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def parse_lines_lenient(lines: DataFrame, columns: list[Column], line: str = "line",
                        keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Every non-empty line becomes a row; fields bind by position, extra ones are ignored.

    A continuous field is the number it spells after trimming spaces, else null; a string
    field is kept exactly (the label keeps its dots); an empty field is null.
    """
    body = _without_cr(F.col(line))
    parsed = lines.where(body != "").select(*keep, F.split(body, ",", -1).alias("_f"))
    out = []
    for i, c in enumerate(columns):
        raw = _field(F.col("_f"), i)
        value = _number(raw) if c.data_type == "double" else F.when(raw != "", raw)
        out.append(value.alias(c.name))
    return parsed.select(*keep, *out)


def parse_lines_strict(lines: DataFrame, columns: list[Column], line: str = "line",
                       keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Type every line and add ``reason`` (null for a good line).

    Fields are trimmed of spaces and an empty field is null; the label loses its
    surrounding dots.  Reasons: 'field_count' (not exactly one field per column) and
    'bad_number' (a continuous field that is not a plain decimal).
    """
    body = _without_cr(F.col(line))
    split = lines.select(*keep, F.split(body, ",", -1).alias("_f"))
    values, checks = [], []
    for i, c in enumerate(columns):
        raw = F.trim(_field(F.col("_f"), i))
        if c.data_type == "double":
            values.append(F.when(raw.rlike(PLAIN_DECIMAL), raw.cast("double")).alias(c.name))
            checks.append(raw.rlike(PLAIN_DECIMAL))
        elif c.kind == "label":
            values.append(F.btrim(F.when(raw != "", raw), F.lit(".")).alias(c.name))
        else:
            values.append(F.when(raw != "", raw).alias(c.name))
    numbers_ok = F.lit(True)
    for check in checks:
        numbers_ok = numbers_ok & F.coalesce(check, F.lit(False))
    reason = (F.when(F.size("_f") != len(columns), "field_count")
              .when(~numbers_ok, "bad_number"))
    return split.select(*keep, *values, reason.alias("reason"))


def first_deliveries(manifest: DataFrame) -> DataFrame:
    """Manifest rows to load: per file name, the earliest delivery (ties: lowest file_id)."""
    w = Window.partitionBy("file_name").orderBy(F.col("received_ts").asc(), F.col("file_id").asc())
    return manifest.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def redelivery_flags(manifest: DataFrame) -> DataFrame:
    """Manifest with ``is_redelivery``: an earlier (or same-time, lower-id) delivery of the name exists."""
    w = Window.partitionBy("file_name").orderBy(F.col("received_ts").asc(), F.col("file_id").asc())
    return manifest.withColumn("is_redelivery", F.row_number().over(w) > 1)


LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
])


class CaptureStore:
    """Typed records, quarantined lines and the ledger of loaded files below one folder.

    Each batch writes its parsed lines in one pass to ``lines/batch=<id>/status=good|bad``,
    then appends its files to the ledger.  Readers only see batches present in the ledger, so a batch that
    stopped half-way is invisible and its files are loaded again by the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = f"{self.path}/_ledger"

    def ledger(self) -> DataFrame:
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(self.ledger_path)

    def _committed(self, status: str) -> DataFrame | None:
        batches = [r.batch_id for r in self.ledger().select("batch_id").distinct().collect()]
        folder = f"{self.path}/lines"
        paths = [f"{folder}/batch={b}/status={status}" for b in batches
                 if path_exists(self.spark, f"{folder}/batch={b}/status={status}")]
        if not paths:
            return None
        return self.spark.read.option("basePath", folder).parquet(*paths).drop("batch", "status")

    def records(self) -> DataFrame | None:
        """Typed good lines of every committed batch."""
        df = self._committed("good")
        return None if df is None else df.drop("reason")

    def quarantine(self) -> DataFrame | None:
        """Bad lines of every committed batch with their reason."""
        df = self._committed("bad")
        return None if df is None else df.select("file_id", "line_no", "reason")

    def pending(self, manifest: DataFrame) -> DataFrame:
        """First deliveries whose file name has not been loaded yet."""
        loaded = self.ledger().select("file_name").distinct()
        return first_deliveries(manifest).join(loaded, on="file_name", how="left_anti")

    def load(self, manifest: DataFrame, lines: DataFrame, columns: list[Column]) -> str | None:
        """Load the pending files of ``manifest`` whose lines are there; returns the batch id (or None).

        The batch's file list is written first, so the data and the ledger entry are built
        from the same list even if the manifest changes meanwhile.
        """
        batch_id = uuid.uuid4().hex[:16]
        plan_path = f"{self.path}/_plans/batch-{batch_id}"
        arrived = lines.select("file_id").distinct()  # a manifest row may come before its lines
        (self.pending(manifest).select("file_id", "file_name").join(arrived, on="file_id", how="left_semi")
         .write.mode("errorifexists").parquet(plan_path))
        todo = self.spark.read.parquet(plan_path)
        if todo.isEmpty():
            return None
        parsed = parse_lines_strict(lines.join(todo.select("file_id"), on="file_id", how="left_semi"), columns)
        parsed = (parsed.withColumn("batch", F.lit(batch_id))
                  .withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("bad")))
        parsed.write.mode("append").partitionBy("batch", "status").parquet(f"{self.path}/lines")
        entries = todo.select(F.lit(batch_id).alias("batch_id"), "file_id", "file_name")
        entries.write.mode("errorifexists").parquet(f"{self.ledger_path}/batch-{batch_id}")
        return batch_id
