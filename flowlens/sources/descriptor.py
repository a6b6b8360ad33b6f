"""The column descriptor of the capture files.

The descriptor is a short text: its first line lists the known classes and is not a column;
every later non-empty line reads ``name: kind.``.  ``continuous`` makes a double column and
any other kind a string column; a final ``label`` string column follows the features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of columns a descriptor may declare.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class Column:
    position: int
    name: str
    kind: str
    data_type: str


def parse_descriptor(specs: DataFrame, line_no: str = "line_no", spec: str = "spec") -> DataFrame:
    """One row per capture-file column: position, name, kind, data_type (label last)."""
    lines = specs.where((F.col(line_no) > 1) & (F.regexp_replace(spec, r"^\s+|\s+$", "") != ""))
    has_colon = F.instr(F.col(spec), ":") > 0
    name = F.regexp_replace(F.substring_index(F.col(spec), ":", 1), r"^\s+|\s+$", "")
    after = F.when(has_colon, F.expr(f"substr({spec}, instr({spec}, ':') + 1)")).otherwise(F.lit(""))
    kind = F.regexp_replace(after, r"^[\s.]+|[\s.]+$", "")
    # The descriptor has one line per column, so ranking it in one partition is cheap.
    w = Window.orderBy(line_no)
    cols = lines.select(F.row_number().over(w).cast("int").alias("position"), name.alias("name"),
                        kind.alias("kind"),
                        F.when(kind == "continuous", "double").otherwise("string").alias("data_type"))
    last = cols.agg(F.max("position").alias("p")).select(
        (F.coalesce(F.col("p"), F.lit(0)) + 1).cast("int").alias("position"),
        F.lit("label").alias("name"), F.lit("label").alias("kind"), F.lit("string").alias("data_type"))
    return cols.unionByName(last)


def descriptor_columns(specs: DataFrame) -> list[Column]:
    """The parsed descriptor on the driver (it is a schema: one entry per column)."""
    rows = parse_descriptor(specs).orderBy("position").limit(MAX_COLUMNS + 1).collect()
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"descriptor declares more than {MAX_COLUMNS} columns")
    return [Column(int(r.position), r.name, r.kind, r.data_type) for r in rows]


def read_descriptor_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a descriptor text file into (line_no, spec) rows, numbered from 1."""
    text = spark.read.text(path)
    return (text.select(F.monotonically_increasing_id().alias("_id"), F.col("value").alias("spec"))
            .select(F.row_number().over(Window.orderBy("_id")).cast("int").alias("line_no"), "spec"))


def schema_of(columns: list[Column]) -> T.StructType:
    return T.StructType([T.StructField(c.name, T.DoubleType() if c.data_type == "double" else T.StringType())
                         for c in columns])
