"""Intermediate tables in the shared working folder, and Python functions in Spark's tasks."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import flowlens
from flowlens.session import work_dir

_sent_to: set[str] = set()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the shared working folder."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back.

    Later steps then re-read files instead of repeating the work, also after losing an
    executor, and every step sees the same rows.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def carried(batch: pa.RecordBatch, names: list[str], first: int, size: int) -> list[pa.Array]:
    """Columns of some rows of a batch, unchanged."""
    return [batch.column(name).slice(first, size) for name in names]


def filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents whose judgement meets ``condition``, with all columns whatever their names."""
    plain = docs.toDF(*[n if n in ("doc_id", "text") else f"column_{k}" for k, n in enumerate(docs.columns)])
    return judge(plain).where(condition).select(plain.columns).toDF(*docs.columns)


def without(frame: DataFrame, *names: str) -> DataFrame:
    """Drop columns whose names an operator is about to add."""
    clashing = {n.lower() for n in names}
    return frame.drop(*[c for c in frame.columns if c.lower() in clashing])


def with_fields(schema: StructType, **types: str) -> StructType:
    """A copy of ``schema`` with more fields."""
    longer = StructType(list(schema.fields))
    for name, kind in types.items():
        longer.add(name, kind)
    return longer


def send_package(spark: SparkSession) -> None:
    """Make this package importable in every Python worker.

    Spark hands it to the executors once per application, as ``--py-files`` does.
    """
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        package = Path(flowlens.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="flowlens-"), "flowlens_package.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _sent_to.add(context.applicationId)


def map_batches(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``DataFrame.mapInArrow`` with this package importable in the workers."""
    send_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)
