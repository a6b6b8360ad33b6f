"""Random shards by a two-pass external shuffle.

Pass one scatters the records uniformly over buckets that fit in memory, by a seeded hash of
their key. Pass two puts each bucket in random order with a Fisher-Yates shuffle and writes it.
The buckets one after another are a random order of the whole table, which is cut into shards
whose row counts differ by at most one.

Nulls in any column are kept as they are. Rows with the same key share a bucket but not a
place. Input columns named ``shard`` or ``slot`` give way to the operator's own. An empty table
gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import new_folder, table, with_fields, without

#: Text bytes of one bucket, which one task holds in memory.
BUCKET_BYTES = 16 << 20
#: The table of buckets, 12 bytes each, is broadcast up to this many of them.
BROADCAST_BUCKETS = 500_000


def shuffle_into_shards(records: DataFrame, path: str, shards: int = 8, seed: int = 42,
                        key: str = "doc_id", text: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``records`` in random order to ``path/shard=0`` and so on, and read them back.

    Adds ``shard`` and ``slot``, the place in the shard, from 0 without gaps.
    """
    records = without(records, "shard", "slot")
    rows, size = records.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    buckets = max(1, math.ceil((size or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)).cast("int")

    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = records.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if buckets <= BROADCAST_BUCKETS:
        places = F.broadcast(places)

    shuffled = (
        records.select(bucket.alias("bucket"), F.struct("*").alias("record"))
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", f"record.{key}", F.xxhash64(f"record.{text}"))
        .groupBy("bucket").agg(F.collect_list("record").alias("records"))
        .join(places, "bucket")
        .select("before", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
        .withColumn("place", F.col("before") + F.col("at")))
    # Shard s holds the places from ceil(s * rows / shards) up to the next shard's first.
    shard = F.floor(F.col("place") * shards / F.lit(max(rows, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(rows) / shards)
    (shuffled.withColumn("shard", shard)
     .select("record.*", "shard", (F.col("place") - first).cast("long").alias("slot"))
     .write.partitionBy("shard").parquet(path))
    schema = with_fields(records.schema, slot="long", shard="integer")
    return records.sparkSession.read.schema(schema).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards and list where each one went."""
    shards = shuffle_into_shards(table(spark, tables_dir, "documents"),
                                 new_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
