"""Probe statistics: latency, percentiles and freshness."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from support import data_dir
from tapelake.operators import probe as R

UTC = dt.timezone.utc
T = dt.datetime(2026, 7, 1, 12, 0, 0, tzinfo=UTC)


def test_latency_and_freshness_hand_values(spark):
    req = spark.createDataFrame(
        [(1, T, "/a", 100.0, True, 200), (2, T, "/a", 200.0, True, 200), (2, T, "/a", 200.0, True, 200),
         (3, T, "/a", 600.0, True, 200), (4, T, "/a", 5000.0, False, None), (5, T, "/a", None, True, 200)],
        "request_id long, started_at timestamp, endpoint string, duration_ms double, ok boolean, status_code int",
    )
    s = R.latency_summary(req).collect()[0]
    assert tuple(s) == (3, 300.0, 100.0, 600.0)
    obs = spark.createDataFrame(
        [(1, T, "A", (T - dt.timedelta(milliseconds=1000)).isoformat()),
         (2, T, "A", (T - dt.timedelta(milliseconds=3000)).isoformat()),
         (3, T, "A", (T + dt.timedelta(milliseconds=500)).isoformat()),
         (3, T, "B", "N/A"), (4, T, "A", "1782920830658"), (4, T, "B", None), (4, T, "C", "2026-07-01T11:00:00"),
         (9, T, "A", (T - dt.timedelta(milliseconds=9000)).isoformat())],
        "request_id long, observed_at timestamp, symbol string, timestamp string",
    )
    f = R.ticker_freshness(obs).collect()[0]
    assert tuple(f) == (3, pytest.approx(13000 / 3, abs=0.005))
    rep = R.benchmark_report(req, obs).collect()[0].asDict()
    assert rep["num_requests"] == 3 and rep["end_to_end_freshness_avg_ms"] == 2000.0


def test_empty_inputs_give_zeros(spark):
    req = spark.createDataFrame([], "request_id long, started_at timestamp, endpoint string, duration_ms double, ok boolean, status_code int")
    obs = spark.createDataFrame([], "request_id long, observed_at timestamp, symbol string, timestamp string")
    assert tuple(R.latency_summary(req).collect()[0]) == (0, 0.0, 0.0, 0.0)
    assert tuple(R.ticker_freshness(obs).collect()[0]) == (0, 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_percentiles_within_rank_tolerance(spark, scale):
    path = os.path.join(data_dir(scale), "api_requests.parquet")
    got = {r["endpoint"]: r for r in R.latency_percentiles(spark.read.parquet(path)).collect()}
    seen, by_endpoint = set(), {}
    for r in pq.read_table(path).to_pylist():
        if r["ok"] and r["duration_ms"] is not None and r["request_id"] not in seen:
            seen.add(r["request_id"])
            by_endpoint.setdefault(r["endpoint"], []).append(r["duration_ms"])
    assert set(got) == set(by_endpoint)
    for ep, values in by_endpoint.items():
        values.sort()
        n = len(values)
        assert got[ep]["requests"] == n
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[ep][col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n, (ep, q)
