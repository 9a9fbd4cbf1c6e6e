"""Serving panels: every band and default of liquidity health, pair stress and the ticker."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tapelake.operators import panels as P
from tapelake.functions.columns import round_half_up
from tapelake.operators.baselines import batch_trends


def test_liquidity_bands(spark):
    cases = [
        ("S1", 120.0, 100.0, 1.0, "Healthy"),
        ("S2", 79.6, 100.0, 0.8, "Healthy"),
        ("S3", 79.4, 100.0, 0.79, "Warning"),
        ("S4", 49.6, 100.0, 0.5, "Warning"),
        ("S5", 49.4, 100.0, 0.49, "Liquidity Crisis"),
        ("S6", 1.0, 100.0, 0.1, "Liquidity Crisis"),
        ("S7", 30.0, None, 0.6, "Warning"),
        ("S8", None, 100.0, 0.0, "No Data"),
        ("S9", 30.0, 0.0, None, "No Data"),
    ]
    watch = spark.createDataFrame([(c[0], c[0], i) for i, c in enumerate(cases)], "symbol string, label string, position int")
    means = spark.createDataFrame([(c[0], c[1]) for c in cases if c[1] is not None], "symbol string, mean_value double")
    base = spark.createDataFrame([(c[0], 1.0, c[2], 1.0, 1.0, 1.0) for c in cases if c[2] is not None],
                                 "symbol string, vwap double, average_trade_value double, monthly_volume double, high double, low double")
    got = {r["symbol"]: r for r in P.liquidity_health(means, watch, base).collect()}
    badges = {"Healthy": "green", "Warning": "yellow", "Liquidity Crisis": "red", "No Data": "gray"}
    for sym, mean, b, ratio, status in cases:
        r = got[sym]
        assert (r["ratio"], r["status"], r["badge"]) == (ratio, status, badges[status]), sym
    assert got["S7"]["historical_baseline"] == 50.0
    assert got["S8"]["historical_baseline"] == 0.0 and got["S9"]["historical_baseline"] == 0.0


def test_stress_scores_and_symmetry(spark):
    cases = [
        (100.0, 100.0, 0.35, "Low"),
        (100.4, 99.6, 0.47, "Low"),
        (101.0, 100.0, 0.5, "Medium"),
        (102.0, 99.0, 0.8, "High"),
        (110.0, 90.0, 0.99, "High"),
    ]
    latest, pairs, base = [], [], []
    for i, (pa, pb, _, _) in enumerate(cases):
        latest += [(f"A{i}", pa), (f"B{i}", pb)]
        base += [(f"A{i}", 100.0), (f"B{i}", 100.0)]
        pairs += [(f"p{i}", f"A{i}", f"B{i}"), (f"q{i}", f"B{i}", f"A{i}")]
    latest += [("N", 102.0), ("M", 100.0)]  # N has no baseline; Z has no live item
    pairs += [("pn", "N", "M"), ("pz", "M", "Z")]
    base += [("M", 100.0)]
    lt = spark.createDataFrame(latest, "symbol string, price double")
    b = spark.createDataFrame([(s, v, 0.0, 0.0, 0.0, 0.0) for s, v in base],
                              "symbol string, vwap double, average_trade_value double, monthly_volume double, high double, low double")
    pr = spark.createDataFrame(pairs, "pair string, symbol_a string, symbol_b string")
    got = {r["pair"]: r for r in P.contagion(pr, P.vwap_deviation(lt, b)).collect()}
    colors = {"Low": "green", "Medium": "yellow", "High": "red"}
    for i, (_, _, score, status) in enumerate(cases):
        for name in (f"p{i}", f"q{i}"):
            assert (got[name]["correlation"], got[name]["status"], got[name]["badge"]) == (score, status, colors[status])
    assert got["pn"]["correlation"] == 0.35  # no baseline: VWAP is the price, deviation 0
    assert (got["pz"]["correlation"], got["pz"]["status"]) == (0.5, "Medium")


def test_watchlist_pairs_in_position_order(spark):
    w = spark.createDataFrame([("X", "XL", 2), ("Y", "YL", 1), ("Z", "ZL", 3)], "symbol string, label string, position int")
    got = sorted(tuple(r) for r in P.watchlist_pairs(w).collect())
    assert got == [("XL <-> ZL", "X", "Z"), ("YL <-> XL", "Y", "X"), ("YL <-> ZL", "Y", "Z")]


def test_ticker_and_trends(spark):
    w = spark.createDataFrame([("A", "A", 1), ("B", "B", 2)], "symbol string, label string, position int")
    stamp = dt.datetime(2026, 7, 1, 2, 16, 10, 608000, tzinfo=dt.timezone.utc)
    latest = spark.createDataFrame([("A", 1783000000000, 3.0, 2.0, 6.005, stamp)],
                                   "symbol string, timestamp long, price double, quantity double, volume_usd double, updated_at timestamp")
    got = {r["symbol"]: r for r in P.live_ticker(latest, w).collect()}
    assert (got["A"]["price"], got["A"]["volume_usd"], got["A"]["timestamp"]) == (3.0, 6.01, "2026-07-01T02:16:10.608000+00:00")
    assert (got["B"]["price"], got["B"]["quantity"], got["B"]["volume_usd"], got["B"]["timestamp"]) == (0.0, 0.0, 0.0, "N/A")
    base = spark.createDataFrame([("A", 1.0, 2.0, 3.0, 4.0, None)],
                                 "symbol string, vwap double, average_trade_value double, monthly_volume double, high double, low double")
    t = {r["symbol"]: tuple(r)[2:] for r in batch_trends(w, base).collect()}
    assert t == {"A": (1.0, 2.0, 3.0, 4.0, 0.0), "B": (0.0, 0.0, 0.0, 0.0, 0.0)}


def test_snapshot_document(spark):
    h = spark.createDataFrame([("A", 1.0, "Healthy", "green", 5.0)], "symbol string, ratio double, status string, badge string, historical_baseline double")
    s = spark.createDataFrame([("A <-> B", 0.5, "Medium", "yellow")], "pair string, correlation double, status string, badge string")
    t = spark.createDataFrame([("A", 1, 1.0, 1.0, 1.0, "N/A")], "symbol string, position int, price double, quantity double, volume_usd double, timestamp string")
    tr = spark.createDataFrame([("A", 1, 1.0, 2.0, 3.0, 4.0, 5.0)], "symbol string, position int, vwap double, average_trade_value double, monthly_volume double, high double, low double")
    doc = json.loads(P.snapshot_document(h, s, t, tr).collect()[0]["snapshot"])
    assert set(doc) == {"liquidity_health", "contagion", "live_ticker", "batch_trends"}
    assert doc["liquidity_health"]["A"]["status"] == "Healthy" and doc["contagion"][0]["pair"] == "A <-> B"
    assert doc["batch_trends"]["A"]["low"] == 5.0


@pytest.mark.parametrize("value,expected", [(0.285, 0.29), (0.495, 0.5), (2.675, 2.68)])
def test_rounding_halves_away_from_zero(spark, value, expected):
    assert spark.range(1).select(round_half_up(F.lit(value), 2)).first()[0] == expected
