"""Jobs that prepare connection logs of sensors that deliver no traffic features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.records import current_records
from flowlens.operators.traffic import traffic_features
from flowlens.plans.common import feed
from flowlens.plans.feed import CURRENT_RECORDS_SQL


def derive_traffic_features(spark: SparkSession, root: str) -> DataFrame:
    """Compute the nine traffic features of all current records from their times, addresses and services."""
    return traffic_features(current_records(feed(spark, root)))


DERIVE_TRAFFIC_FEATURES_SQL = f"""
WITH {CURRENT_RECORDS_SQL},
placed AS (
  SELECT record_id, dst_addr, service, conn_state, start_ts,
         row_number() OVER (PARTITION BY dst_addr ORDER BY start_ts, record_id) AS place
  FROM cur
),
counted AS (
  SELECT record_id, least(place, 255) AS l, count(*) OVER host AS h, count(*) OVER srv AS s,
         count(*) FILTER (WHERE conn_state = 'HALF') OVER host AS half,
         count(*) FILTER (WHERE conn_state = 'REJ') OVER host AS rej,
         count(*) OVER both_same AS same,
         count(*) OVER (PARTITION BY dst_addr, service ORDER BY place RANGE BETWEEN 254 PRECEDING AND CURRENT ROW) AS ls
  FROM placed
  WINDOW host AS (PARTITION BY dst_addr ORDER BY start_ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
         srv AS (PARTITION BY service ORDER BY start_ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
         both_same AS (PARTITION BY dst_addr, service ORDER BY start_ts
                       RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW)
)
SELECT record_id, h::DOUBLE AS host_conn_2s, s::DOUBLE AS srv_conn_2s, half / h AS syn_err_rate, rej / h AS rej_rate,
       same / h AS same_srv_rate, (h - same) / h AS diff_srv_rate, l::DOUBLE AS dst_host_conns,
       ls::DOUBLE AS dst_host_srv_conns, ls / l AS dst_host_same_srv_rate
FROM counted
"""
