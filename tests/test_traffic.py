"""Traffic features of connection logs against DuckDB and against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from flowlens.operators.traffic import traffic_features
from flowlens.plans import traffic
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(traffic.derive_traffic_features(spark, root), duck(root, traffic.DERIVE_TRAFFIC_FEATURES_SQL))


def test_borders_between_parts_change_nothing(spark):
    draw = random.Random(8)
    start = dt.datetime(2026, 3, 2)
    rows = [(i, start + dt.timedelta(milliseconds=500 * draw.randrange(240)), draw.choice("aab"),
             draw.choice(["web", "mail", None]), draw.choice(["OK", "HALF", "REJ", None])) for i in range(900)]
    frame = spark.createDataFrame(
        rows, "record_id long, start_ts timestamp_ntz, dst_addr string, service string, conn_state string")
    found = {r.record_id: tuple(r)[1:] for r in traffic_features(frame, 3, 300).collect()}
    assert len(found) == len(rows)
    for i, at, host, service, _ in rows:
        near = [r for r in rows if at - dt.timedelta(seconds=2) <= r[1] <= at]
        to_host = [r for r in near if r[2] == host]
        latest = sorted((r for r in rows if r[2] == host and (r[1], r[0]) <= (at, i)), key=lambda r: (r[1], r[0]))[-255:]
        n, same, of_service = len(to_host), sum(r[3] == service for r in to_host), sum(r[3] == service for r in latest)
        assert found[i] == pytest.approx((
            n, sum(r[3] == service for r in near), sum(r[4] == "HALF" for r in to_host) / n,
            sum(r[4] == "REJ" for r in to_host) / n, same / n, (n - same) / n, len(latest), of_service,
            of_service / len(latest)))
    assert traffic_features(frame.limit(0)).count() == 0
