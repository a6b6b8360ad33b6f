"""Exact deduplication by comparing recipes of content-defined chunks.

Each text is cut where its own content says so, and every chunk is replaced by an identifier:
its SHA-256 digest, verified by its length and an independent 64-bit hash. A text is then the
ordered list of its chunk identifiers, its recipe. Two texts are equal exactly when their
recipes are, so only recipes are shuffled and compared, however long the documents are.

Texts that differ only in the case of the letters A to Z count as equal, and null counts as
an empty text. Of equal texts the row with the largest ``doc_id`` stays. Rows that repeat both
``doc_id`` and text are deliveries of one document and get the same decision; a null ``doc_id``
stays only when its whole group has none. An empty table gives an empty result, and other
columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import table, written

#: A chunk ends at a space between a word that ends in one of the first letters and one that
#: starts with one of the second, but has at least 256 and at most 16,384 characters.
CHUNK_PATTERN = r"(?s).{256,16384}?(?<=[eaoi][nrs]\s[a-dA-D])|.{1,16384}"


def normalised(text: str | Column) -> Column:
    """The text in which equal documents are identical: A to Z in lower case, null empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(column, F.lit("")), ascii_uppercase, ascii_lowercase)


def chunks(text: Column) -> Column:
    """Cut a text at content-defined places; the pieces joined give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's digest and the ordered identifiers of its chunks."""
    identifier = lambda chunk: F.struct(
        F.unhex(F.sha2(chunk, 256)).alias("digest"),
        F.octet_length(chunk).alias("bytes"),
        F.xxhash64(chunk).alias("check"))
    texts = docs.select("doc_id", normalised("text").alias("text"))
    return texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                        F.transform(chunks(F.col("text")), identifier).alias("recipe"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    found = written(recipes(docs), "recipes")
    groups = found.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                         F.count("*").alias("group_size"))
    # Written, so that the join reads both sides anew and can split a recipe that very many
    # documents share.
    repeated = written(groups.where("group_size > 1"), "repeated-recipes")
    return found.join(repeated, "recipe", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")),
                   F.lit(True)).alias("kept"),
        "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Rows with a null ``doc_id`` all stay."""
    dropped = exact_duplicates(docs).where("NOT kept").select("doc_id", "text_sha256")
    same = (docs["doc_id"] == dropped["doc_id"]) & (F.sha2(normalised(docs["text"]), 256) == dropped["text_sha256"])
    return docs.join(dropped, same, "left_anti")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of them stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


DOCUMENT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
