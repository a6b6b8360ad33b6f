"""Scoring with saved centres, cluster reports and detection metrics against DuckDB."""

from __future__ import annotations

import pytest

from flowlens.plans import saved_model as sm
from oracle import assert_same, duck

CASES = [
    (sm.assign_saved_centroids, sm.ASSIGN_SAVED_CENTROIDS_SQL),
    (sm.cluster_label_counts, sm.CLUSTER_LABEL_COUNTS_SQL),
    (sm.cluster_label_profile, sm.CLUSTER_LABEL_PROFILE_SQL),
    (sm.ordered_cluster_report, sm.ORDERED_CLUSTER_REPORT_SQL),
    (sm.cluster_composition_report, sm.CLUSTER_COMPOSITION_REPORT_SQL),
    (sm.majority_cluster_mapping, sm.MAJORITY_CLUSTER_MAPPING_SQL),
    (sm.flag_anomalies, sm.FLAG_ANOMALIES_SQL),
    (sm.project_predictions, sm.PROJECT_PREDICTIONS_SQL),
    (sm.binary_confusion_counts, sm.BINARY_CONFUSION_COUNTS_SQL),
    (sm.roc_auc, sm.ROC_AUC_SQL),
    (sm.weighted_f1, sm.WEIGHTED_F1_SQL),
    (sm.binary_f1, sm.BINARY_F1_SQL),
    (sm.per_label_detection_rate, sm.PER_LABEL_DETECTION_RATE_SQL),
    (sm.category_detection_summary, sm.CATEGORY_DETECTION_SUMMARY_SQL),
    (sm.cluster_purity_entropy, sm.CLUSTER_PURITY_ENTROPY_SQL),
    (sm.sensor_daily_anomaly_rate, sm.SENSOR_DAILY_ANOMALY_RATE_SQL),
    (sm.explain_flagged_records, sm.EXPLAIN_FLAGGED_RECORDS_SQL),
    (sm.hot_destination_report, sm.HOT_DESTINATION_REPORT_SQL),
    (sm.attack_incidents, sm.ATTACK_INCIDENTS_SQL),
    (sm.cluster_share_drift_by_day, sm.CLUSTER_SHARE_DRIFT_BY_DAY_SQL),
    (sm.top_distance_outliers, sm.TOP_DISTANCE_OUTLIERS_SQL),
    (sm.cluster_numeric_profile, sm.CLUSTER_NUMERIC_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_flag_takes_both_values(spark, sf001):
    flags = {r.flag for r in sm.flag_anomalies(spark, sf001).select("flag").distinct().collect()}
    assert flags == {0.0, 1.0}


def _scores(root, sql):
    return duck(root, sql)


def test_distance_quantile_rank_error(spark, sf001):
    got = sm.distance_threshold_quantile(spark, sf001).collect()[0]
    scores = duck(sf001, f"""
        WITH {sm.CURRENT_RECORDS_SQL}, {sm.MODELLING_SQL}, {sm.assignment_sql('ms', sm.PROFILE_MODEL)}
        SELECT sqrt(distance) AS score FROM asg JOIN ms USING (record_id) WHERE split = 'train'""")["score"]
    n = len(scores)
    assert got.n_train == n
    assert (scores < got.p99).sum() <= 0.991 * n
    assert (scores <= got.p99).sum() >= 0.989 * n


def test_approx_sources_within_five_percent(spark, sf001):
    got = sm.approx_distinct_sources_per_destination(spark, sf001).toPandas().set_index("dst_addr")
    exact = duck(sf001, f"""
        WITH {sm.CURRENT_RECORDS_SQL}
        SELECT dst_addr, count(*) AS n, count(DISTINCT src_addr) AS exact FROM cur GROUP BY 1""").set_index("dst_addr")
    joined = exact.join(got, rsuffix="_got")
    assert len(joined) == len(got)
    assert (joined["n"] == joined["n_got"]).all()
    assert ((joined["approx_sources"] - joined["exact"]).abs() <= 0.05 * joined["exact"]).all()
