"""Committed snapshots of a Parquet table, for jobs that must resume after a stop.

A job writes each new version of its table into a fresh folder and then appends one small
commit entry naming that folder and the batch it merged.  Readers only see folders named
by a commit, so a version left half-written by a stopped job is never read, and a batch
that already has a commit is skipped when the job runs again.  Nothing is overwritten or
deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowlens.session import path_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("snapshot", T.StringType(), False),
])


@dataclass
class Commit:
    seq: int
    batch_id: str
    snapshot: str


class SnapshotTable:
    """A table whose versions are immutable folders listed in a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"

    def commits(self) -> list[Commit]:
        if not path_exists(self.spark, self.log_path):
            return []
        rows = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(self.log_path).collect())
        return sorted((Commit(int(r.seq), r.batch_id, r.snapshot) for r in rows), key=lambda c: c.seq)

    def committed_batches(self) -> set[str]:
        return {c.batch_id for c in self.commits()}

    def latest(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path}/{head.snapshot}")

    def latest_path(self) -> str | None:
        """Folder of the latest committed version, or None."""
        head = self.latest()
        return None if head is None else f"{self.path}/{head.snapshot}"

    def read_all(self) -> DataFrame | None:
        """Every committed version together (for append-only use: one part per batch)."""
        commits = self.commits()
        if not commits:
            return None
        return self.spark.read.parquet(*[f"{self.path}/{c.snapshot}" for c in commits])

    def commit_with(self, write, batch_id: str) -> Commit:
        """Call ``write(folder)`` for a fresh folder, then record it as ``batch_id``'s result."""
        head = self.latest()
        seq = 0 if head is None else head.seq + 1
        snapshot = f"snap-{seq:08d}-{uuid.uuid4().hex[:12]}"
        write(f"{self.path}/{snapshot}")
        entry = self.spark.createDataFrame([(seq, batch_id, snapshot)], COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_path}/entry-{seq:08d}-{uuid.uuid4().hex[:8]}")
        return Commit(seq, batch_id, snapshot)

    def commit(self, df: DataFrame, batch_id: str, partition_by: list[str] | None = None) -> Commit:
        """Write ``df`` as the next version and record it as the result of ``batch_id``."""
        def write(folder: str) -> None:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(folder)
        return self.commit_with(write, batch_id)


def save_model(spark: SparkSession, folder: str, model, name: str = "model") -> str:
    """Save an MLlib model or pipeline as the new version under ``folder``; returns its path.

    Saving again under the same folder replaces which version is current without deleting
    the earlier one.
    """
    table = SnapshotTable(spark, folder)
    commit = table.commit_with(lambda path: model.write().save(path), name)
    return f"{table.path}/{commit.snapshot}"


def current_model_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the current saved version under ``folder``, or None if nothing is saved."""
    return SnapshotTable(spark, folder).latest_path()
