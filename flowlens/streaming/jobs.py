"""Structured Streaming jobs over the connection feed and over arriving capture files.

Every job reads a streaming DataFrame, writes to a file sink or table with a checkpoint
folder, and can be stopped and started again: progress lives in the checkpoint, sinks are
written exactly once per micro-batch, and the jobs' own rules (first arrival, lateness
allowance) are deterministic, so the final sink content does not depend on how the stream
was cut into micro-batches.

By default a job processes what has arrived and stops, as a schedule needs it, and
``run(query)`` waits for that. With another ``trigger``, such as ``{"processingTime": "1 minute"}``,
it runs on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.labels import clean_label
from flowlens.functions.vectors import nearest_center
from flowlens.operators.records import no_null
from flowlens.sources import capture as cap
from flowlens.sources.descriptor import Column


def read_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, ``files_per_trigger`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def _append(rows: DataFrame, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**_trigger(trigger)).start())


def _epoch() -> F.Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def wall_clock_instant(col: str) -> F.Column:
    """A zone-less (wall-clock UTC) timestamp as an instant, for watermarks and windows.

    Event-time operators need instants; reading the wall clock as UTC keeps windows
    aligned to the wall-clock hour whatever the session time zone is.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col(col)))


def wall_clock(col: F.Column) -> F.Column:
    """Inverse of ``wall_clock_instant``: an instant back to a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch())


def _arrivals(stream: DataFrame, delay: str) -> DataFrame:
    """Collapse exact re-deliveries: rows equal in record_id and ingest_ts are one arrival."""
    return (stream.withColumn("_ingest_event", wall_clock_instant("ingest_ts"))
            .withWatermark("_ingest_event", delay)
            .dropDuplicates(["record_id", "_ingest_event"]))


# ---------------------------------------------------------------- first arrival per record

def dedupe_stream(stream: DataFrame, sink: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Pass on the first arrival of every record to the Parquet sink at ``sink``.

    Rows are dealt by record id. Within a micro-batch the arrival with the smallest ingest_ts wins,
    for all ids of a partition at once; keyed state (one flag per record id, kept in the state
    store next to the checkpoint) then remembers which ids were already passed on.  The cost of a
    micro-batch grows with the batch, not with the history, and the file sink plus checkpoint write
    every micro-batch exactly once.
    """
    def first_arrivals(batches):
        def earliest(held):
            table = pa.Table.from_batches(held).combine_chunks()
            order = pc.sort_indices(table, sort_keys=[("record_id", "ascending"), ("ingest_ts", "ascending")])
            ids = table.column("record_id").take(order).combine_chunks()
            codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
            return table.take(order.filter(pa.array(np.append(True, codes[1:] != codes[:-1])))).combine_chunks().to_batches()

        held, rows, kept = [], 0, 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows > 2 * kept + 100_000:  # repeated deliveries do not pile up
                held = earliest(held)
                rows = kept = sum(b.num_rows for b in held)
        if held:
            yield from earliest(held)

    first = stream.repartition(F.col("record_id")).mapInArrow(first_arrivals, stream.schema)
    out = first.dropDuplicates(["record_id"])
    return _append(out, sink, checkpoint, trigger)


def read_deduped(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the dedupe stream has written to ``sink``."""
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- scoring

def score_stream(stream: DataFrame, numeric: Sequence[str], centres, mapping: DataFrame, sink: str,
                 checkpoint: str, dedupe_delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Score arrivals with saved centres and a fixed normal-cluster mapping; append to ``sink``.

    ``mapping`` (cluster_id, is_normal) is computed before the stream starts and joined by
    broadcast.  Re-deliveries share record_id and ingest_ts and collapse; a correction has a
    later ingest_ts and gets its own row.
    """
    rows = _arrivals(stream.where(no_null(numeric)), dedupe_delay)
    scored = rows.withColumn("_n", nearest_center(numeric, centres)).withColumn("cluster_id", F.col("_n.cluster_id"))
    m = F.broadcast(mapping.select("cluster_id", "is_normal"))
    flagged = (scored.join(m, on="cluster_id", how="left")
               .withColumn("flag", F.when(F.coalesce("is_normal", F.lit(False)), 0.0).otherwise(1.0)))
    out = flagged.select("record_id", "ingest_ts", "start_ts", "dst_addr", "cluster_id", "flag")
    return _append(out, sink, checkpoint, trigger)


# ---------------------------------------------------------------- windowed counts

#: How far a sensor's clock may run ahead of the feed's.
CLOCK_SKEW_S = 600


def _windowed(stream: DataFrame, duration: str, lateness_s: int) -> DataFrame:
    """Add ``window`` over start_ts and drop arrivals later than window end + lateness.

    The drop rule uses each row's own ingest_ts, so it does not depend on batching.  The
    watermark (on start_ts, lateness plus clock skew) only decides when a window is final and
    its state can go; it never drops a row that the rule keeps.  For that, no start time may be
    further ahead of its own arrival than the skew: such rows come from a wrong clock, have no
    true window and are left out before they can move the watermark.
    """
    events = (stream.withColumn("_start_event", wall_clock_instant("start_ts"))
              .withColumn("_ingest_event", wall_clock_instant("ingest_ts"))
              .where(F.col("_start_event") <= F.col("_ingest_event") + F.make_dt_interval(secs=F.lit(CLOCK_SKEW_S))))
    w = (events.withWatermark("_start_event", f"{lateness_s + CLOCK_SKEW_S} seconds")
         .withColumn("window", F.window("_start_event", duration)))
    limit = F.col("window.end") + F.make_dt_interval(secs=F.lit(lateness_s))
    return w.where(F.col("_ingest_event") <= limit)


def label_counts_stream(stream: DataFrame, sink: str, checkpoint: str, duration: str = "1 hour",
                        lateness_s: int = 7200, trigger: dict | None = None) -> StreamingQuery:
    """Distinct records per hour of start time and clean label, each window emitted once final."""
    rows = _windowed(stream, duration, lateness_s)
    rows = rows.withColumn("label", F.when(clean_label("label") != "", clean_label("label")))
    distinct = rows.dropDuplicates(["window", "label", "record_id"])
    counts = distinct.groupBy("window", "label").agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(wall_clock(F.col("window.start")).alias("window_start"), "label", "n")
    return _append(out, sink, checkpoint, trigger)


def flagged_counts_stream(stream: DataFrame, numeric: Sequence[str], centres, mapping: DataFrame, sink: str,
                          checkpoint: str, duration: str = "10 minutes", lateness_s: int = 7200,
                          trigger: dict | None = None) -> StreamingQuery:
    """Arrivals and flagged arrivals per ten-minute window of start time and destination.

    Counts are combined map-side before the state store, so a destination receiving a large
    share of the traffic does not land whole in one task.
    """
    rows = _windowed(stream.where(no_null(numeric)), duration, lateness_s)
    rows = rows.dropDuplicates(["window", "record_id", "_ingest_event"])
    scored = rows.withColumn("_n", nearest_center(numeric, centres)).withColumn("cluster_id", F.col("_n.cluster_id"))
    m = F.broadcast(mapping.select("cluster_id", "is_normal"))
    flagged = (scored.join(m, on="cluster_id", how="left")
               .withColumn("flag", F.when(F.coalesce("is_normal", F.lit(False)), 0.0).otherwise(1.0)))
    counts = flagged.groupBy("window", "dst_addr").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("flag") == 1.0, 1)).alias("n_flagged"))
    out = counts.select(wall_clock(F.col("window.start")).alias("window_start"), "dst_addr", "n", "n_flagged")
    return _append(out, sink, checkpoint, trigger)


# ---------------------------------------------------------------- capture files

def ingest_capture_stream(manifest_stream: DataFrame, lines: DataFrame, columns: list[Column],
                          store_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load capture files as their manifest entries arrive, each file name exactly once.

    Each micro-batch of manifest rows is handed to the same ledger-backed loader as the
    batch job: names already in the ledger are skipped, so a micro-batch replayed after a
    stop neither loses nor doubles a file.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        cap.CaptureStore(batch.sparkSession, store_path).load(batch, lines, columns)

    return (manifest_stream.writeStream.foreachBatch(load)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())
