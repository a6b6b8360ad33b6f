"""Traffic features of connection logs: how busy a connection's destination and service were.

A busy destination or service can hold a large share of all connections, so no window spans all of
its rows. Rows are dealt out by time or by position, and those just before a border are repeated
behind it, so every window still sees all it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A connection is compared with those that started up to so many microseconds earlier.
LOOK_BACK_US = 2_000_000
#: And with so many latest connections to its destination, itself included.
LATEST = 255


def _micros(name: str) -> Column:
    """Microseconds since 1970 of a wall-clock time, whatever the session's time zone."""
    since = f"CAST({name} - TIMESTAMP_NTZ'1970-01-01' AS INTERVAL SECOND)"
    return F.expr(f"CAST(CAST({since} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def _dealt(rows: DataFrame, place: Column, size: int, reach: int) -> DataFrame:
    """Deal rows into ``part``s of ``size`` places; the last ``reach`` places of one are repeated in the next.

    ``own`` tells a row from its repetition.
    """
    part = F.floor(place / F.lit(size)).cast("long")
    near_end = F.pmod(place, F.lit(size)) >= size - reach
    return rows.withColumn("_home", part).withColumn("part", F.explode(
        F.when(near_end, F.array("_home", F.col("_home") + 1)).otherwise(F.array("_home")))).withColumn(
        "own", F.col("part") == F.col("_home")).drop("_home")


def traffic_features(records: DataFrame, seconds_per_part: int = 60, rows_per_part: int = 100_000) -> DataFrame:
    """The nine traffic features of each record, from ``record_id, start_ts, dst_addr, service, conn_state``.

    Two seconds back, the record's own instant included: connections to the same destination and to
    the same service, and among the former the shares that were half open, rejected, and of the same
    or another service. Among the latest 255 connections to the destination (by start, then
    ``record_id``): how many there are, and how many and which share have the same service. A null
    service is a service of its own. ``record_id`` must be unique; an empty table gives an empty result.
    """
    size = seconds_per_part * 1_000_000
    rows = records.select("record_id", "dst_addr", "service", "conn_state", _micros("start_ts").alias("at"))

    def recent(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("at").rangeBetween(-LOOK_BACK_US, 0)

    rows = _dealt(rows, F.col("at"), size, LOOK_BACK_US).withColumn(
        "srv_conn_2s", F.count("*").over(recent("part", "service"))).where("own").drop("part", "own")

    # The windows by service reuse the partitions by destination, so this is one shuffle.
    near = recent("part", "dst_addr")
    earlier = Window.partitionBy("part", "dst_addr").orderBy("at", "record_id").rowsBetween(
        Window.unboundedPreceding, 0)
    rows = (_dealt(rows, F.col("at"), size, LOOK_BACK_US)
            .withColumn("host_conn_2s", F.count("*").over(near))
            .withColumn("half_open", F.count(F.when(F.col("conn_state") == "HALF", 1)).over(near))
            .withColumn("rejected", F.count(F.when(F.col("conn_state") == "REJ", 1)).over(near))
            .withColumn("place_in_part", F.count(F.when(F.col("own"), 1)).over(earlier))
            .withColumn("same_service", F.count("*").over(recent("part", "dst_addr", "service")))
            .where("own").drop("own", "conn_state"))

    # Places among all connections to a destination: those in earlier parts come first.
    before = Window.partitionBy("dst_addr").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(_micros("start_ts") / F.lit(size)).cast("long").alias("part")
    sizes = records.groupBy("dst_addr", part).count().withColumn("n_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    rows = rows.join(sizes.drop("count"), ["dst_addr", "part"]).withColumn(
        "place", F.col("n_before") + F.col("place_in_part") - 1).drop("part", "n_before", "place_in_part")
    latest = Window.partitionBy("dst_addr", "part", "service").orderBy("place").rangeBetween(1 - LATEST, 0)
    rows = _dealt(rows, F.col("place"), rows_per_part, LATEST - 1).withColumn(
        "dst_host_srv_conns", F.count("*").over(latest)).where("own").withColumn(
        "dst_host_conns", F.least(F.col("place") + 1, F.lit(LATEST)))

    columns = {
        "host_conn_2s": F.col("host_conn_2s"), "srv_conn_2s": F.col("srv_conn_2s"),
        "syn_err_rate": F.col("half_open") / F.col("host_conn_2s"),
        "rej_rate": F.col("rejected") / F.col("host_conn_2s"),
        "same_srv_rate": F.col("same_service") / F.col("host_conn_2s"),
        "diff_srv_rate": (F.col("host_conn_2s") - F.col("same_service")) / F.col("host_conn_2s"),
        "dst_host_conns": F.col("dst_host_conns"), "dst_host_srv_conns": F.col("dst_host_srv_conns"),
        "dst_host_same_srv_rate": F.col("dst_host_srv_conns") / F.col("dst_host_conns"),
    }
    return rows.select("record_id", *[value.cast("double").alias(name) for name, value in columns.items()])
