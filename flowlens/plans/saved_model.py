"""Jobs that score records with saved k-means centres and report on the clusters.

The saved models (``centroid_sets``) hold centres on the raw numeric values, so scoring is
a projection: each record goes to the centre at the smallest squared distance.  Which
clusters count as normal is learned from training rows (majority mapping) and drives the
anomaly flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.labels import NORMAL_LABEL, anomaly_truth
from flowlens.functions.vectors import largest_deviations
from flowlens.operators import metrics as met
from flowlens.operators import monitoring as mon
from flowlens.operators import profiles as prof
from flowlens.operators.assign import assign_to_centroids
from flowlens.operators.records import current_records, modelling_rows, scoring_rows
from flowlens.plans.common import CATALOG, CENTROIDS, feed, numeric_columns, prepared_modelling_rows
from flowlens.plans.feed import CURRENT_RECORDS_SQL
from flowlens.plans.labels import DICTIONARY_SQL
from flowlens.plans.splits import MODELLING_SQL
from flowlens.sources.centroids import load_centroids
from flowlens.sources.tables import read_table

DETECTION_MODEL = "km_k23"
PROFILE_MODEL = "km_k8"

# The 22 numeric columns of the connection feed in table order (used by the DuckDB statements).
NUMERIC_SQL_COLUMNS = [
    "duration_s", "bytes_out", "bytes_in", "wrong_frags", "urgent_pkts", "hot_events", "failed_logins",
    "compromised_cnt", "root_shell", "su_tries", "file_creates", "shell_cnt", "access_files",
    "host_conn_2s", "srv_conn_2s", "syn_err_rate", "rej_rate", "same_srv_rate", "diff_srv_rate",
    "dst_host_conns", "dst_host_srv_conns", "dst_host_same_srv_rate",
]


def _sq_distance_sql() -> str:
    return " + ".join(f"(r.{c} - c.center[{i + 1}]) * (r.{c} - c.center[{i + 1}])"
                      for i, c in enumerate(NUMERIC_SQL_COLUMNS))


def assignment_sql(source: str, model: str, name: str = "asg") -> str:
    """DuckDB statement assigning every row of ``source`` to the nearest centre of ``model``."""
    return f"""
{name} AS (
  SELECT r.record_id, c.cluster_id::INTEGER AS cluster_id, {_sq_distance_sql()} AS distance
  FROM {source} r CROSS JOIN (SELECT DISTINCT cluster_id, center FROM centroid_sets WHERE model_name = '{model}') c
  QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY round(distance, 9), c.cluster_id) = 1
)"""


NOT_NULL_SQL = " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_SQL_COLUMNS)

# Modelling rows with split, key and km_k23 cluster, the majority mapping and the flag.
FLAGGED_SQL = f"""{CURRENT_RECORDS_SQL}, {DICTIONARY_SQL}, {MODELLING_SQL},
{assignment_sql('ms', DETECTION_MODEL)},
mk AS (
  SELECT ms.*, d.label_key, a.cluster_id, a.distance
  FROM ms JOIN dict d ON d.label = ms.clean JOIN asg a USING (record_id)
),
cnt AS (SELECT split, cluster_id, label_key, count(*) AS n FROM mk GROUP BY 1, 2, 3),
best AS (
  SELECT cluster_id, label_key AS mapped_key, sum(n) OVER (PARTITION BY cluster_id) AS n_train
  FROM cnt WHERE split = 'train'
  QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, label_key) = 1
),
clusters AS (SELECT DISTINCT cluster_id::INTEGER AS cluster_id FROM centroid_sets WHERE model_name = '{DETECTION_MODEL}'),
mapping AS (
  SELECT c.cluster_id, d.label AS mapped_label, b.mapped_key, coalesce(b.n_train, 0)::BIGINT AS n_train,
         coalesce(d.label = 'normal', false) AS is_normal
  FROM clusters c LEFT JOIN best b USING (cluster_id) LEFT JOIN dict d ON d.label_key = b.mapped_key
),
fl AS (
  SELECT mk.*, CASE WHEN m.is_normal THEN 0.0 ELSE 1.0 END AS flag,
         CASE WHEN mk.clean = 'normal' THEN 0.0 ELSE 1.0 END AS is_anomaly,
         coalesce(m.mapped_key, -1.0) AS prediction
  FROM mk JOIN mapping m USING (cluster_id)
)"""


# ---------------------------------------------------------------- shared steps

def _centres(spark: SparkSession, root: str, model: str):
    return load_centroids(read_table(spark, root, CENTROIDS), model)


def assigned_modelling_rows(spark: SparkSession, root: str, model: str = DETECTION_MODEL):
    """(modelling rows with split, label_key, cluster_id and distance; dictionary)."""
    rows, dictionary = prepared_modelling_rows(spark, root)
    numeric = numeric_columns(spark, root)
    return assign_to_centroids(rows, numeric, _centres(spark, root, model)), dictionary


def mapping_for(spark: SparkSession, root: str, assigned: DataFrame, dictionary: DataFrame,
                model: str = DETECTION_MODEL) -> DataFrame:
    train_counts = prof.cluster_label_counts(assigned.where(F.col("split") == "train"), by=())
    cluster_ids = [cid for cid, _ in _centres(spark, root, model)]
    return prof.majority_mapping(train_counts, cluster_ids, dictionary)


def flagged_modelling_rows(spark: SparkSession, root: str, model: str = DETECTION_MODEL) -> DataFrame:
    """Modelling rows with split, label_key, cluster_id, flag and is_anomaly."""
    assigned, dictionary = assigned_modelling_rows(spark, root, model)
    mapping = mapping_for(spark, root, assigned, dictionary, model)
    return prof.flag_by_mapping(assigned, mapping).withColumn("is_anomaly", anomaly_truth("label"))


def flagged_traffic(spark: SparkSession, root: str, model: str = DETECTION_MODEL) -> DataFrame:
    """All current records with every numeric present, labelled or not, with cluster, the
    cluster's ``mapped_label`` and flag."""
    return _flagged_traffic(spark, root, *assigned_modelling_rows(spark, root, model), model)


def _flagged_traffic(spark: SparkSession, root: str, assigned: DataFrame, dictionary: DataFrame, model: str) -> DataFrame:
    mapping = mapping_for(spark, root, assigned, dictionary, model)
    numeric = numeric_columns(spark, root)
    traffic = assign_to_centroids(scoring_rows(feed(spark, root)), numeric, _centres(spark, root, model))
    named = traffic.join(F.broadcast(mapping.select("cluster_id", "mapped_label")), "cluster_id", "left")
    return prof.flag_by_mapping(named, mapping)


# ---------------------------------------------------------------- jobs

def assign_saved_centroids(spark: SparkSession, root: str, model: str = DETECTION_MODEL) -> DataFrame:
    """Nearest saved centre and squared distance for every scorable current record."""
    numeric = numeric_columns(spark, root)
    rows = scoring_rows(feed(spark, root))
    return assign_to_centroids(rows, numeric, _centres(spark, root, model)).select(
        "record_id", "cluster_id", "distance")


ASSIGN_SAVED_CENTROIDS_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
s AS (SELECT * FROM cur WHERE {NOT_NULL_SQL}),
{assignment_sql('s', DETECTION_MODEL)}
SELECT record_id, cluster_id, distance FROM asg
"""


def cluster_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clusters (km_k23) against class keys, for train and test."""
    assigned, _ = assigned_modelling_rows(spark, root)
    return prof.cluster_label_counts(assigned)


CLUSTER_LABEL_COUNTS_SQL = f"""
WITH {FLAGGED_SQL}
SELECT split, cluster_id, label_key, n FROM cnt
"""


def cluster_label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per split and cluster, its classes and counts, largest first."""
    return prof.cluster_label_profile(cluster_label_counts(spark, root))


CLUSTER_LABEL_PROFILE_SQL = f"""
WITH {FLAGGED_SQL}
SELECT split, cluster_id,
       list({{'label_key': label_key, 'n': n}} ORDER BY n DESC, label_key) AS label_dist
FROM cnt GROUP BY 1, 2
"""


def ordered_cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Train profiles by ascending cluster id, first 150."""
    profile = cluster_label_profile(spark, root).where(F.col("split") == "train")
    return prof.ordered_cluster_report(profile, 150)


ORDERED_CLUSTER_REPORT_SQL = f"""
WITH {FLAGGED_SQL},
p AS (
  SELECT cluster_id, list({{'label_key': label_key, 'n': n}} ORDER BY n DESC, label_key) AS label_dist
  FROM cnt WHERE split = 'train' GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY cluster_id))::INTEGER AS position, cluster_id, label_dist
FROM p ORDER BY cluster_id LIMIT 150
"""


def cluster_composition_report(spark: SparkSession, root: str, model: str = PROFILE_MODEL) -> DataFrame:
    """What kinds of record each cluster of a saved model holds (all modelling rows)."""
    numeric = numeric_columns(spark, root)
    rows = modelling_rows(feed(spark, root), numeric).select("label", *numeric)
    assigned = assign_to_centroids(rows, numeric, _centres(spark, root, model))
    return prof.cluster_composition(assigned.select("cluster_id", "label"))


CLUSTER_COMPOSITION_REPORT_SQL = f"""
WITH {CURRENT_RECORDS_SQL}, {MODELLING_SQL},
{assignment_sql('ms', PROFILE_MODEL)},
c AS (SELECT a.cluster_id, ms.clean AS label, count(*) AS n FROM ms JOIN asg a USING (record_id) GROUP BY 1, 2),
g AS (
  SELECT cluster_id, sum(n)::BIGINT AS n_rows, count(*) AS n_labels,
         list({{'label': label, 'n': n}} ORDER BY n DESC, label) AS label_dist
  FROM c GROUP BY 1
)
SELECT cluster_id, n_rows, n_labels, label_dist[1].label AS top_label,
       label_dist[1].n / n_rows AS top_share, label_dist
FROM g
"""


def majority_cluster_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each km_k23 cluster's most common training class, and whether it counts as normal."""
    assigned, dictionary = assigned_modelling_rows(spark, root)
    return mapping_for(spark, root, assigned, dictionary)


MAJORITY_CLUSTER_MAPPING_SQL = f"""
WITH {FLAGGED_SQL}
SELECT cluster_id, mapped_label, mapped_key, n_train, is_normal FROM mapping
"""


def flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flag each modelling row whose km_k23 cluster is not a normal cluster."""
    return flagged_modelling_rows(spark, root).select("record_id", "split", "cluster_id", "flag", "is_anomaly")


FLAG_ANOMALIES_SQL = f"""
WITH {FLAGGED_SQL}
SELECT record_id, split, cluster_id, flag, is_anomaly FROM fl
"""


def project_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Uniform numeric (prediction, label) pair: the cluster's mapped key against the true key."""
    assigned, dictionary = assigned_modelling_rows(spark, root)
    mapping = mapping_for(spark, root, assigned, dictionary).select("cluster_id", "mapped_key")
    return (assigned.join(F.broadcast(mapping), on="cluster_id", how="left")
            .select("record_id", "split",
                    F.coalesce(F.col("mapped_key"), F.lit(-1.0)).cast("double").alias("prediction"),
                    F.col("label_key").cast("double").alias("label")))


PROJECT_PREDICTIONS_SQL = f"""
WITH {FLAGGED_SQL}
SELECT record_id, split, prediction::DOUBLE AS prediction, label_key::DOUBLE AS label FROM fl
"""


def binary_confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp, tn, fn of the anomaly flag per split."""
    return met.confusion_counts(flagged_modelling_rows(spark, root))


BINARY_CONFUSION_COUNTS_SQL = f"""
WITH {FLAGGED_SQL}
SELECT split, count(*) FILTER (WHERE flag = 1 AND is_anomaly = 1) AS tp,
       count(*) FILTER (WHERE flag = 1 AND is_anomaly = 0) AS fp,
       count(*) FILTER (WHERE flag = 0 AND is_anomaly = 0) AS tn,
       count(*) FILTER (WHERE flag = 0 AND is_anomaly = 1) AS fn
FROM fl GROUP BY 1
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Balanced accuracy of the hard anomaly flag, which is its ROC AUC, per split."""
    return met.roc_auc(flagged_modelling_rows(spark, root))


ROC_AUC_SQL = f"""
WITH {FLAGGED_SQL},
cm AS ({BINARY_CONFUSION_COUNTS_SQL.replace(f"WITH {FLAGGED_SQL}", "")})
SELECT split, CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc FROM cm
"""


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Class F1 of the cluster-derived prediction, weighted by true class size, per split."""
    return met.weighted_f1(project_predictions(spark, root), "prediction", "label")


def _weighted_f1_sql(pred: str, truth: str) -> str:
    return f"""
cells AS (SELECT split, {truth} AS t, {pred} AS p, count(*) AS n FROM fl GROUP BY 1, 2, 3),
pt AS (SELECT split, t AS c, sum(n) AS n_c, sum(CASE WHEN t = p THEN n ELSE 0 END) AS tp FROM cells GROUP BY 1, 2),
pp AS (SELECT split, p AS c, sum(n) AS predicted_c FROM cells GROUP BY 1, 2),
tot AS (SELECT split, sum(n) AS n FROM cells GROUP BY 1)
SELECT pt.split, sum(n_c / tot.n * 2 * tp / (n_c + coalesce(predicted_c, 0)))::DOUBLE AS f1
FROM pt LEFT JOIN pp USING (split, c) JOIN tot USING (split) GROUP BY 1
"""


WEIGHTED_F1_SQL = f"WITH {FLAGGED_SQL}, {_weighted_f1_sql('prediction', 'label_key')}"


def binary_f1(spark: SparkSession, root: str) -> DataFrame:
    """Weighted F1 of the normal-or-anomalous flag per split."""
    return met.weighted_f1(flagged_modelling_rows(spark, root), "flag", "is_anomaly")


BINARY_F1_SQL = f"WITH {FLAGGED_SQL}, {_weighted_f1_sql('flag', 'is_anomaly')}"


def per_label_detection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Which classes the detector catches: flagged share per split and class."""
    return met.detection_rate(flagged_modelling_rows(spark, root), ["split", "label"])


PER_LABEL_DETECTION_RATE_SQL = f"""
WITH {FLAGGED_SQL}
SELECT split, clean AS label, count(*) AS n, count(*) FILTER (WHERE flag = 1) AS n_flagged,
       count(*) FILTER (WHERE flag = 1) / count(*) AS flagged_share
FROM fl GROUP BY 1, 2
"""


def category_detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flagged share per catalogue category on test rows."""
    test = flagged_modelling_rows(spark, root).where(F.col("split") == "test")
    per_label = test.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                          F.count(F.when(F.col("flag") == 1.0, 1)).alias("n_flagged"))
    cats = read_table(spark, root, CATALOG).select("label", "category")
    joined = per_label.join(cats, on="label", how="left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("uncatalogued")))
    return (joined.groupBy("category").agg(F.sum("n").cast("bigint").alias("n"),
                                           F.sum("n_flagged").cast("bigint").alias("n_flagged"))
            .withColumn("flagged_share", F.col("n_flagged") / F.col("n")))


CATEGORY_DETECTION_SUMMARY_SQL = f"""
WITH {FLAGGED_SQL}
SELECT coalesce(k.category, 'uncatalogued') AS category, count(*) AS n,
       count(*) FILTER (WHERE flag = 1) AS n_flagged, count(*) FILTER (WHERE flag = 1) / count(*) AS flagged_share
FROM fl LEFT JOIN label_catalog k ON k.label = fl.clean
WHERE split = 'test' GROUP BY 1
"""


def cluster_purity_entropy(spark: SparkSession, root: str) -> DataFrame:
    """How mixed each km_k23 cluster's classes are on training rows."""
    counts = cluster_label_counts(spark, root).where(F.col("split") == "train")
    return prof.purity_entropy(counts)


CLUSTER_PURITY_ENTROPY_SQL = f"""
WITH {FLAGGED_SQL},
t AS (SELECT cluster_id, n, sum(n) OVER (PARTITION BY cluster_id) AS tot FROM cnt WHERE split = 'train')
SELECT cluster_id, max(tot)::BIGINT AS n, max(n) / max(tot) AS purity, -sum(n / tot * ln(n / tot)) + 0.0 AS entropy
FROM t GROUP BY 1
"""


def sensor_daily_anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of flagged connections per sensor over all scorable traffic."""
    return mon.daily_flag_rate(flagged_traffic(spark, root), "sensor_id")


TRAFFIC_SQL = f"""{FLAGGED_SQL},
s AS (SELECT * FROM cur WHERE {NOT_NULL_SQL}),
{assignment_sql('s', DETECTION_MODEL, 'sa')},
tr AS (
  SELECT s.*, sa.cluster_id, sa.distance, CASE WHEN m.is_normal THEN 0.0 ELSE 1.0 END AS flag
  FROM s JOIN sa USING (record_id) JOIN mapping m USING (cluster_id)
)"""

SENSOR_DAILY_ANOMALY_RATE_SQL = f"""
WITH {TRAFFIC_SQL}
SELECT sensor_id, CAST(start_ts AS DATE) AS start_date, count(*) AS n, count(*) FILTER (WHERE flag = 1) AS n_flagged,
       count(*) FILTER (WHERE flag = 1) / count(*) AS flagged_share
FROM tr GROUP BY 1, 2
"""


def explain_flagged_records(spark: SparkSession, root: str) -> DataFrame:
    """Why a connection was flagged: the three features in which it lies farthest from normal traffic.

    A deviation is the distance from the mean of normal training rows in standard deviations of all
    training rows.
    """
    numeric = numeric_columns(spark, root)
    assigned, dictionary = assigned_modelling_rows(spark, root)
    usual = met.usual_values(assigned.where(F.col("split") == "train"), numeric, F.col("label") == NORMAL_LABEL)
    flagged = _flagged_traffic(spark, root, assigned, dictionary, DETECTION_MODEL).where(F.col("flag") == 1.0)
    largest = largest_deviations(numeric, usual, 3)
    return flagged.select("record_id", "cluster_id", largest.alias("d")).select(
        "record_id", "cluster_id", F.col("d.name").alias("features"), F.col("d.deviation").alias("deviations"))


EXPLAIN_FLAGGED_RECORDS_SQL = f"""
WITH {TRAFFIC_SQL},
long AS ({" UNION ALL ".join(f"""
  SELECT record_id, cluster_id, {i} AS i, '{c}' AS name,
         CASE WHEN m IS NULL THEN NULL WHEN coalesce(s, 0) = 0 THEN 0.0 ELSE ({c} - m) / s END AS deviation
  FROM tr, (SELECT avg({c}) FILTER (WHERE clean = 'normal') AS m, stddev_samp({c}) AS s FROM ms WHERE split = 'train')
  WHERE flag = 1""" for i, c in enumerate(NUMERIC_SQL_COLUMNS))}
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY round(abs(deviation), 9) DESC, i) AS place FROM long
  QUALIFY place <= 3
)
SELECT record_id, cluster_id, list(name ORDER BY place) FILTER (WHERE deviation IS NOT NULL) AS features,
       list(deviation ORDER BY place) FILTER (WHERE deviation IS NOT NULL) AS deviations
FROM top GROUP BY 1, 2
"""


def hot_destination_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 destinations with the most flagged connections."""
    return mon.hot_destinations(flagged_traffic(spark, root), 20)


HOT_DESTINATION_REPORT_SQL = f"""
WITH {TRAFFIC_SQL},
d AS (
  SELECT dst_addr, count(*) AS n, count(*) FILTER (WHERE flag = 1) AS n_flagged,
         count(DISTINCT CASE WHEN flag = 1 THEN src_addr END) AS n_sources
  FROM tr GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY n_flagged DESC, dst_addr))::INTEGER AS rank, dst_addr, n, n_flagged, n_sources
FROM d ORDER BY n_flagged DESC, dst_addr LIMIT 20
"""


def attack_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Flagged connections per destination, joined into incidents that responders can handle as one."""
    return mon.incidents(flagged_traffic(spark, root).where(F.col("flag") == 1.0))


ATTACK_INCIDENTS_SQL = f"""
WITH {TRAFFIC_SQL},
f AS (SELECT tr.*, m.mapped_label FROM tr JOIN mapping m USING (cluster_id) WHERE flag = 1),
o AS (
  SELECT *, CASE WHEN start_ts <= lag(start_ts) OVER (PARTITION BY dst_addr ORDER BY start_ts, record_id) + INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS opens
  FROM f
),
i AS (SELECT *, sum(opens) OVER (PARTITION BY dst_addr ORDER BY start_ts, record_id) AS incident FROM o),
c AS (SELECT dst_addr, incident, mapped_label, count(*) AS n FROM i WHERE mapped_label IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY dst_addr, incident ORDER BY n DESC, mapped_label) = 1)
SELECT i.dst_addr, min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts, count(*) AS n,
       count(DISTINCT src_addr) AS n_sources, max(t.mapped_label) AS main_label
FROM i LEFT JOIN t ON t.dst_addr IS NOT DISTINCT FROM i.dst_addr AND t.incident = i.incident
GROUP BY i.dst_addr, i.incident
"""

BASELINE_WEEK = ("2026-03-02", "2026-03-08")


def cluster_share_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily mix of traffic over km_k8 clusters against the first week's mix."""
    numeric = numeric_columns(spark, root)
    traffic = assign_to_centroids(scoring_rows(feed(spark, root)), numeric, _centres(spark, root, PROFILE_MODEL))
    return mon.cluster_share_drift(traffic.select("start_ts", "cluster_id"), *BASELINE_WEEK)


CLUSTER_SHARE_DRIFT_BY_DAY_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
s AS (SELECT * FROM cur WHERE {NOT_NULL_SQL}),
{assignment_sql('s', PROFILE_MODEL)},
daily AS (SELECT CAST(s.start_ts AS DATE) AS start_date, a.cluster_id, count(*) AS n FROM s JOIN asg a USING (record_id) GROUP BY 1, 2),
base AS (
  SELECT cluster_id, sum(n) / (SELECT sum(n) FROM daily WHERE start_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-08') AS baseline_share
  FROM daily WHERE start_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-08' GROUP BY 1
)
SELECT start_date, cluster_id, n, n / sum(n) OVER (PARTITION BY start_date) AS share,
       coalesce(b.baseline_share, 0.0) AS baseline_share,
       n / sum(n) OVER (PARTITION BY start_date) - coalesce(b.baseline_share, 0.0) AS diff
FROM daily LEFT JOIN base b USING (cluster_id)
"""


def top_distance_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 current records farthest from every km_k8 centre."""
    numeric = numeric_columns(spark, root)
    traffic = assign_to_centroids(scoring_rows(feed(spark, root)), numeric, _centres(spark, root, PROFILE_MODEL))
    return mon.top_distance_outliers(traffic, 100)


TOP_DISTANCE_OUTLIERS_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
s AS (SELECT * FROM cur WHERE {NOT_NULL_SQL}),
{assignment_sql('s', PROFILE_MODEL)},
o AS (SELECT s.record_id, a.cluster_id, s.dst_addr, s.label, sqrt(a.distance) AS score FROM s JOIN asg a USING (record_id))
SELECT (row_number() OVER (ORDER BY score DESC, record_id))::INTEGER AS rank, record_id, cluster_id, dst_addr, label, score
FROM o ORDER BY score DESC, record_id LIMIT 100
"""


def distance_threshold_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 99th percentile of distance to the nearest km_k8 centre over train rows."""
    assigned, _ = assigned_modelling_rows(spark, root, PROFILE_MODEL)
    train = assigned.where(F.col("split") == "train").withColumn("score", F.sqrt("distance"))
    return mon.distance_quantile(train, "score", 0.99)


def approx_distinct_sources_per_destination(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sources per destination over current records."""
    cur = current_records(feed(spark, root)).select("dst_addr", "src_addr")
    return mon.approx_sources(cur)


def cluster_numeric_profile(spark: SparkSession, root: str, model: str = PROFILE_MODEL) -> DataFrame:
    """What each saved centre stands for: per cluster and numeric column, the mean of the
    records assigned to it next to the centre's own value (all scorable current records)."""
    numeric = numeric_columns(spark, root)
    centres = _centres(spark, root, model)
    traffic = assign_to_centroids(scoring_rows(feed(spark, root)).select(*numeric), numeric, centres)
    wide = traffic.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"),
                                             *[F.avg(c).alias(f"__mean_{i}") for i, c in enumerate(numeric)])
    pairs = ", ".join(f"'{c}', __mean_{i}" for i, c in enumerate(numeric))
    long = wide.selectExpr("cluster_id", "n", f"stack({len(numeric)}, {pairs}) AS (column_name, mean)")
    values = spark.createDataFrame([(cid, c, float(v)) for cid, centre in centres for c, v in zip(numeric, centre)],
                                   "cluster_id int, column_name string, center_value double")
    return (long.join(F.broadcast(values), on=["cluster_id", "column_name"], how="left")
            .select("cluster_id", "column_name", "n", "mean", "center_value"))


_NUMERIC_LIST_SQL = ", ".join(NUMERIC_SQL_COLUMNS)
_NUMERIC_NAMES_SQL = ", ".join(f"'{c}'" for c in NUMERIC_SQL_COLUMNS)

CLUSTER_NUMERIC_PROFILE_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
s AS (SELECT * FROM cur WHERE {NOT_NULL_SQL}),
{assignment_sql('s', PROFILE_MODEL)},
j AS (SELECT a.cluster_id, {_NUMERIC_LIST_SQL} FROM s JOIN asg a USING (record_id)),
long AS (UNPIVOT j ON {_NUMERIC_LIST_SQL} INTO NAME column_name VALUE v),
agg AS (SELECT cluster_id, column_name, count(*) AS n, avg(v) AS mean FROM long GROUP BY 1, 2),
cv AS (
  SELECT cluster_id::INTEGER AS cluster_id, unnest([{_NUMERIC_NAMES_SQL}]) AS column_name, unnest(center) AS center_value
  FROM (SELECT DISTINCT cluster_id, center FROM centroid_sets WHERE model_name = '{PROFILE_MODEL}')
)
SELECT agg.cluster_id, agg.column_name, agg.n, agg.mean, cv.center_value
FROM agg LEFT JOIN cv USING (cluster_id, column_name)
"""
