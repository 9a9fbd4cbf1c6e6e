"""The live store: upsert, expiry, newest items, and the hourly replay against a brute force."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from support import data_dir
from tapelake.operators import live as L
from tapelake.schemas import SPEED_ITEM_SCHEMA

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def item(seq, symbol, ts_ms, price, qty, written_s=0, ttl=None):
    return (seq, symbol, ts_ms, float(price), float(qty), float(price) * float(qty),
            T0 + dt.timedelta(seconds=written_s), ttl if ttl is not None else ts_ms // 1000 + 86400, None)


@pytest.fixture()
def store(spark):
    rows = [
        item(1, "AAAUSD", 1780272002000, 100, 1),
        item(2, "AAAUSD", 1780272002000, 101, 2),
        item(3, "AAAUSD", 1780272001000, 99, 1, written_s=30),
        item(4, "AAAUSD", 1780185600000, 50, 1),  # ttl is exactly 1780272000
    ]
    # A second symbol with 51 distinct times: the oldest falls out of the newest fifty.
    rows += [item(100 + i, "BBBUSD", 1780272000000 + i * 1000, 10, 1) for i in range(51)]
    return spark.createDataFrame(rows, SPEED_ITEM_SCHEMA)


def test_upsert_expiry_latest_recent(store):
    up = L.upsert_latest(store)
    assert sorted(r["seq"] for r in up.filter("symbol = 'AAAUSD'").collect()) == [2, 3, 4]
    assert sorted(r["seq"] for r in L.upsert_latest(up).collect()) == sorted(r["seq"] for r in up.collect())
    live = L.expire_items(up, 1780272000)
    assert sorted(r["seq"] for r in live.filter("symbol = 'AAAUSD'").collect()) == [2, 3]
    latest = {r["symbol"]: r for r in L.latest_items(live).collect()}
    assert latest["AAAUSD"]["price"] == 101.0
    avg = {r["symbol"]: (r["items"], r["mean_value"]) for r in L.recent_average_value(live).collect()}
    assert avg["AAAUSD"] == (2, 150.5)
    recent = L.recent_items(live).filter("symbol = 'BBBUSD'").collect()
    assert len(recent) == 50 and min(r["timestamp"] for r in recent) == 1780272001000


def test_replay_ties_on_seq_keep_latest_write(spark):
    rows = [item(7, "X", 1000, 1, 1, written_s=0), item(7, "X", 1000, 2, 1, written_s=5)]
    up = L.upsert_latest(spark.createDataFrame(rows, SPEED_ITEM_SCHEMA)).collect()
    assert len(up) == 1 and up[0]["price"] == 2.0


def brute_force_hours(rows, start, end, step=3600):
    """At each grid point: per key the largest (seq, updated_at) written by then, if not expired."""
    out = {}
    for h in range(start, end + 1, step):
        best = {}
        for r in rows:
            w = r["updated_at"].timestamp()
            if w <= h:
                k = (r["symbol"], r["timestamp"])
                if k not in best or (r["seq"], w) > (best[k]["seq"], best[k]["updated_at"].timestamp()):
                    best[k] = r
        out[h] = {k: v["seq"] for k, v in best.items() if v["ttl"] > h}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_item_hours_matches_replay(spark, scale):
    path = os.path.join(data_dir(scale), "speed_log.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    start, end = 1782867600, 1783123200  # 2026-07-01 01:00 to 2026-07-04 00:00 UTC
    held = L.item_hours(spark.read.parquet(path), start, end).collect()
    got = {}
    for r in held:
        got.setdefault(int(r["as_of"].replace(tzinfo=dt.timezone.utc).timestamp()), {})[(r["symbol"], r["timestamp"])] = r["seq"]
    want = brute_force_hours(pq.read_table(path).to_pylist(), start, end)
    for h, keys in want.items():
        assert got.get(h, {}) == keys, h


@pytest.mark.parametrize("n", [1, 3])
def test_trimmed_replay_keeps_the_newest_items(spark, n):
    path = os.path.join(data_dir("sf0.001"), "speed_log.parquet")
    start, end = 1782867600, 1783123200
    spans = L.holder_spans(spark.read.parquet(path), start, end, newest=n)
    got = {}
    for r in L.newest_per_point(L.expand_spans(spans), n).collect():
        h = int(r["as_of"].replace(tzinfo=dt.timezone.utc).timestamp())
        got.setdefault(h, set()).add((r["symbol"], r["timestamp"], r["seq"]))
    for h, held in brute_force_hours(pq.read_table(path).to_pylist(), start, end).items():
        newest = {}
        for (symbol, ms), seq in sorted(held.items(), key=lambda kv: kv[0][1], reverse=True):
            newest.setdefault(symbol, []).append((symbol, ms, seq))
        assert got.get(h, set()) == {x for items in newest.values() for x in items[:n]}, h


def test_collisions_and_lag(spark):
    rows = [
        item(1, "A", 5000, 1, 1, written_s=10),
        item(2, "A", 5000, 1, 1, written_s=11),
        item(2, "A", 5000, 1, 1, written_s=99),  # replay of seq 2
        item(3, "A", 5000, 1, 1, written_s=12),
        item(4, "B", 7000, 1, 1, written_s=70),
    ]
    df = spark.createDataFrame(rows, SPEED_ITEM_SCHEMA)
    c = {r["symbol"]: (r["collided_keys"], r["replaced_items"]) for r in L.same_millisecond_collisions(df).collect()}
    assert c == {"A": (1, 2)}
    lag = {r["symbol"]: r for r in L.ingest_lag_summary(df).collect()}
    base = T0.timestamp() * 1000
    assert lag["A"]["items"] == 3
    assert lag["A"]["max_lag_ms"] == pytest.approx(base + 12000 - 5000)
    assert lag["B"]["late_items"] == 1


def test_rolling_windows(spark):
    rows = [item(1, "A", 60_000 * 10 + 5, 2, 1), item(2, "A", 60_000 * 12, 4, 3)]
    w = {r["window_start"]: r for r in L.rolling_metrics(spark.createDataFrame(rows, SPEED_ITEM_SCHEMA)).collect()}
    assert len(w) == 7  # minutes 6..12
    both = w[dt.datetime(1970, 1, 1, 0, 10)]
    assert (both["trades"], both["total_value"], both["mean_value"], both["vwap"]) == (2, 14.0, 7.0, 3.5)


def test_ingest_lag_percentiles_within_rank_tolerance(spark, sf001):
    import math

    path = os.path.join(sf001, "speed_log.parquet")
    got = {r["symbol"]: r for r in L.ingest_lag_percentiles(spark.read.parquet(path)).collect()}
    first = {}
    for r in pq.read_table(path).to_pylist():
        k = (r["seq"], r["symbol"], r["timestamp"])
        w = r["updated_at"]
        first[k] = min(first.get(k, w), w)
    lags = {}
    for (seq, sym, ts), w in first.items():
        lags.setdefault(sym, []).append(w.timestamp() * 1000 - ts)
    assert set(got) == set(lags)
    for sym, values in lags.items():
        values.sort()
        n = len(values)
        assert got[sym]["items"] == n
        for q, col in [(0.5, "p50_lag_ms"), (0.95, "p95_lag_ms"), (0.99, "p99_lag_ms")]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[sym][col]) < 1e-3]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n, (sym, q)
