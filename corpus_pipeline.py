"""Turn a table of documents into packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept. The
filters learn from the ``labels`` table in ``tables_dir``. Rejected documents and duplicates are
gone after their stage; the last stage returns where each document's tokens go.

A null text counts as an empty one, which the quality rules reject. Rows that
repeat both ``doc_id`` and text share every decision, so they stay or go together. Other columns are kept up to
the last stage, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm import exact_dedup, near_dedup, packing, quality_rules, toxicity
from flowlens.llm.storage import table, written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.passing(docs, table(spark, tables_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.not_toxic(docs, table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
