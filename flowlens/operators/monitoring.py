"""Operational reports over scored traffic: rates per sensor and day, hot destinations,
drift of the cluster mix, distance outliers and thresholds, and source fan-in.

All are aggregations with map-side partial results, so a destination that receives a third
of all traffic is combined inside each task before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_flag_rate(scored: DataFrame, by: str = "sensor_id", flag: str = "flag") -> DataFrame:
    """Rows, flagged rows and flagged share per ``by`` and start date."""
    return (scored.groupBy(by, F.to_date("start_ts").alias("start_date"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(flag) == 1.0, 1)).alias("n_flagged"))
            .withColumn("flagged_share", F.col("n_flagged") / F.col("n")))


def hot_destinations(scored: DataFrame, top: int = 20, flag: str = "flag") -> DataFrame:
    """Destinations ranked by flagged connections (ties by address), with distinct sources
    among flagged rows.  Distinct counting is planned as a two-level aggregation on
    (destination, source), so a hot destination is spread over many tasks."""
    flagged_src = F.when(F.col(flag) == 1.0, F.col("src_addr"))
    per_dst = (scored.groupBy("dst_addr")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(F.col(flag) == 1.0, 1)).alias("n_flagged"),
                    F.countDistinct(flagged_src).alias("n_sources")))
    ranked = per_dst.orderBy(F.col("n_flagged").desc(), F.col("dst_addr").asc()).limit(top)
    w = Window.orderBy(F.col("n_flagged").desc(), F.col("dst_addr").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "dst_addr", "n", "n_flagged", "n_sources")


def cluster_share_drift(assigned: DataFrame, baseline_start: str, baseline_end: str,
                        cluster: str = "cluster_id") -> DataFrame:
    """Daily share of each cluster against its share over a baseline date range (inclusive).

    Only the (date, cluster) count table -- days x clusters rows -- is windowed.
    """
    daily = (assigned.groupBy(F.to_date("start_ts").alias("start_date"), cluster)
             .agg(F.count(F.lit(1)).alias("n")))
    in_base = (F.col("start_date") >= F.to_date(F.lit(baseline_start))) & (
        F.col("start_date") <= F.to_date(F.lit(baseline_end)))
    base = (daily.where(in_base).groupBy(cluster).agg(F.sum("n").alias("_bn"))
            .withColumn("baseline_share", F.col("_bn") / F.sum("_bn").over(Window.partitionBy())))
    day_total = F.sum("n").over(Window.partitionBy("start_date"))
    return (daily.withColumn("share", F.col("n") / day_total)
            .join(base.select(cluster, "baseline_share"), on=cluster, how="left")
            .withColumn("baseline_share", F.coalesce(F.col("baseline_share"), F.lit(0.0)))
            .withColumn("diff", F.col("share") - F.col("baseline_share"))
            .select("start_date", cluster, "n", "share", "baseline_share", "diff"))


def top_distance_outliers(assigned: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` rows farthest from their nearest centre (Euclidean), ties by record id.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of k rows per task.
    """
    scored = assigned.withColumn("score", F.sqrt("distance"))
    ranked = scored.orderBy(F.col("score").desc(), F.col("record_id").asc()).limit(top)
    w = Window.orderBy(F.col("score").desc(), F.col("record_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "record_id", "cluster_id",
                         "dst_addr", "label", "score")


def distance_quantile(scored: DataFrame, score: str = "score", q: float = 0.99,
                      accuracy: int = 10_000) -> DataFrame:
    """Row count and an approximate quantile of ``score`` (rank error about n / accuracy)."""
    return scored.agg(F.count(F.lit(1)).alias("n_train"),
                      F.percentile_approx(score, q, accuracy).alias("p99"))


def approx_sources(current: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and an HLL sketch estimate of distinct sources per destination.

    The sketch keeps exact hash coupons while a destination has few sources, so small
    counts come out exact, and switches to 2**lg_config_k registers (relative standard
    error about 1.04 / 2**(lg_config_k/2), 0.8% for 14) for large ones.  Sketches merge
    map-side, so a hot destination costs one sketch per task, not one row per record.
    """
    return (current.groupBy("dst_addr")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("src_addr", lg_config_k)).alias("approx_sources")))


def label_mix_shift(labelled: DataFrame, catalog: DataFrame, normal: str = "normal") -> DataFrame:
    """Daily share of each attack category per sensor against the sensor's own first week.

    A category of the first week is listed on every later day too, with n = 0 where it is
    missing.  Only the (sensor, date, category) counts are windowed and joined.
    """
    per_label = labelled.groupBy("sensor_id", F.to_date("start_ts").alias("start_date"), "label").agg(
        F.count(F.lit(1)).alias("n"))
    category = F.when(F.col("label") != normal, F.coalesce("category", F.lit("uncatalogued")))
    daily = (per_label.join(catalog.select("label", "category"), "label", "left")
             .groupBy("sensor_id", "start_date", category.alias("category")).agg(F.sum("n").alias("n")))
    sensor = Window.partitionBy("sensor_id")
    daily = (daily.withColumn("early", F.col("start_date") < F.date_add(F.min("start_date").over(sensor), 7))
             .withColumn("total", F.sum("n").over(Window.partitionBy("sensor_id", "start_date")))
             .withColumn("early_total", F.sum(F.when(F.col("early"), F.col("n"))).over(sensor)))
    attacks = daily.where(F.col("category").isNotNull())
    baseline = attacks.where("early").groupBy(F.col("sensor_id").alias("base_sensor"), "category").agg(
        F.sum("n").alias("early_n"))
    days = daily.select("sensor_id", "start_date", "total", "early_total").distinct()
    key = ["sensor_id", "start_date", "category", "total", "early_total"]
    listed = days.join(baseline, F.col("sensor_id").eqNullSafe(F.col("base_sensor"))).select(
        *key, F.lit(0).cast("long").alias("n"), "early_n")
    shares = (attacks.select(*key, "n", F.lit(0).cast("long").alias("early_n")).unionByName(listed)
              .groupBy(*key).agg(F.sum("n").alias("n"), F.max("early_n").alias("early_n"))
              .withColumn("share", F.col("n") / F.col("total"))
              .withColumn("baseline_share", F.col("early_n") / F.col("early_total")))
    return shares.select("sensor_id", "start_date", "category", "n", "share", "baseline_share",
                         (F.col("share") - F.col("baseline_share")).alias("diff"),
                         ((F.col("n") > 0) & (F.col("early_n") == 0)).alias("is_new"))


def incidents(flagged: DataFrame) -> DataFrame:
    """Join flagged connections to one destination into incidents more than an hour apart.

    Records of one clock hour always belong together, so only the hours of a destination are
    put in order, not its records: a destination with a third of the traffic stays small.
    """
    micros = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col("start_ts"))
    cells = flagged.groupBy("dst_addr", F.floor(micros / 3_600_000_000).alias("hour"), "src_addr", "mapped_label").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_ts").alias("first"), F.max("start_ts").alias("last"))
    in_order = Window.partitionBy("dst_addr").orderBy("hour")
    hours = (cells.groupBy("dst_addr", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("reach", F.lag("last").over(in_order) + F.expr("INTERVAL 1 HOUR"))
             .withColumn("opens", F.when(F.col("reach").isNull() | (F.col("first") > F.col("reach")), F.col("first")))
             .select(F.col("dst_addr").alias("hour_dst"), F.col("hour").alias("hour_number"),
                     F.last("opens", ignorenulls=True).over(in_order).alias("first_start_ts")))
    placed = cells.join(hours, F.col("dst_addr").eqNullSafe(F.col("hour_dst")) & (F.col("hour") == F.col("hour_number")))
    totals = placed.groupBy("dst_addr", "first_start_ts").agg(
        F.max("last").alias("last_start_ts"), F.sum("n").alias("n"), F.countDistinct("src_addr").alias("n_sources"))
    main = (placed.where(F.col("mapped_label").isNotNull())
            .groupBy(F.col("dst_addr").alias("main_dst"), F.col("first_start_ts").alias("main_ts"), "mapped_label")
            .agg(F.sum("n").alias("n"))
            .groupBy("main_dst", "main_ts").agg(F.min(F.struct(-F.col("n"), "mapped_label")).alias("best"))
            .select("main_dst", "main_ts", F.col("best.mapped_label").alias("main_label")))
    same = F.col("dst_addr").eqNullSafe(F.col("main_dst")) & (F.col("first_start_ts") == F.col("main_ts"))
    return totals.join(main, same, "left").select(
        "dst_addr", "first_start_ts", "last_start_ts", "n", "n_sources", "main_label")
