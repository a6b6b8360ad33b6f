"""The chain from documents to packed sequences, on whole small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm.storage import table


def test_every_stage_works_on_what_the_one_before_kept(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    before = docs.union(docs.limit(3)).union(spark.createDataFrame([(None,) * len(docs.columns)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.written(stage(spark, before, sf0001), "stage-test")
        assert 0 < after.count()
        if name != "packing":
            assert after.columns == docs.columns and after.exceptAll(before).isEmpty()
            before = after
    # Rows that repeat both id and text stay together; no text stays under two ids.
    assert before.groupBy(F.lower("text")).agg(F.countDistinct("doc_id").alias("ids")).where("ids > 1").isEmpty()
    assert after.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
    places = after.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.where("used <> end OR used > 2048").isEmpty()
