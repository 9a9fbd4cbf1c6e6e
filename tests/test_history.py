"""Historical views on hand-built trades, and the CSV source round trip."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tapelake.operators import history as H
from tapelake.operators import quality as Q
from tapelake.plans.history_jobs import batch_views_from_csv
from tapelake.schemas import TRADE_FILE_SCHEMA
from tapelake.sources.trade_files import read_trade_csv

# Epoch second 1780272000 is 2026-06-01 00:00:00 UTC; times are microseconds.
AAA = [
    (1, 100.0, 1.0, 100.0, 1780272000100000, True, True),
    (2, 102.0, 2.0, 204.0, 1780272000900000, False, True),
    (3, 98.0, 3.0, 294.0, 1780275600000000, True, True),
    (4, 104.0, 4.0, 416.0, 1780275600000000, False, True),
    (5, 110.0, 1.0, 110.0, 1782864000000000, True, True),
]
BBB = [
    (1, 10.0, 5.0, 50.0, 1780272001000000, True, True),
    (2, 10.0, 5.0, 50.0, 1780272002000000, False, True),
]


def _rows(spark, files):
    data = [(name, *r) for name, rows in files.items() for r in rows]
    schema = "file_name string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADE_FILE_SCHEMA.fields)
    return spark.createDataFrame(data, schema)


@pytest.fixture()
def trades(spark):
    rows = _rows(spark, {"AAAUSD-trades-2026-06.csv": AAA, "BBBUSD-trades-2026-06.csv": BBB})
    return H.enrich_trades(rows)


def by_key(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_monthly_report_matches_hand_values(trades):
    got = by_key(H.monthly_market_report(trades), "symbol", "trade_month")
    a = got[("AAAUSD", "2026-06")]
    assert (a["open"], a["high"], a["low"], a["close"], a["volume"]) == (100.0, 104.0, 98.0, 104.0, 10.0)
    assert a["vwap"] == pytest.approx(101.4) and a["trades"] == 4 and a["total_value"] == pytest.approx(1014)
    assert a["mean_value"] == pytest.approx(253.5) and a["largest"] == 416
    assert a["price_stddev"] == pytest.approx(2.5820, abs=1e-4) and a["price_variance"] == pytest.approx(6.6667, abs=1e-4)
    assert a["value_stddev"] == pytest.approx(134.2374, abs=1e-4)
    j = got[("AAAUSD", "2026-07")]
    assert (j["open"], j["close"], j["trades"]) == (110.0, 110.0, 1)
    assert j["price_stddev"] is None and j["price_variance"] is None and j["value_stddev"] is None
    b = got[("BBBUSD", "2026-06")]
    assert (b["open"], b["close"], b["vwap"], b["price_stddev"]) == (10.0, 10.0, 10.0, 0.0)


def test_open_close_tie_break_on_trade_id(spark):
    # Trades 3 and 4 share a microsecond; a NULL id sorts first.
    rows = _rows(spark, {"X-trades-2026-06.csv": [
        (4, 2.0, 1.0, 2.0, 1780272000000000, True, True),
        (3, 1.0, 1.0, 1.0, 1780272000000000, True, True),
        (None, 7.0, 1.0, 7.0, 1780272000000000, True, True),
        (9, None, 1.0, None, 1780272000000001, True, True),
    ]})
    r = H.monthly_ohlcv(H.enrich_trades(rows)).collect()[0]
    assert r["open"] == 7.0 and r["close"] is None  # last row has a NULL price


def test_summary_top_trades_and_hours(trades):
    s = by_key(H.symbol_summary(trades), "symbol")
    assert [s["AAAUSD"][k] for k in ["total_trades", "average_price", "minimum_price", "maximum_price", "total_quantity", "total_trade_value"]] == [
        5, pytest.approx(102.8), 98.0, 110.0, 11.0, pytest.approx(1124.0)]
    top = H.top_trades(trades, 10).orderBy("symbol", "rank").collect()
    assert [r["trade_id"] for r in top if r["symbol"] == "AAAUSD"] == [4, 3, 2, 5, 1]
    assert [r["trade_id"] for r in top if r["symbol"] == "BBBUSD"] == [1, 2]
    assert top[0]["timestamp"] == dt.datetime(2026, 6, 1, 1, 0, 0)
    hours = H.top_hourly_volume(trades, 2).orderBy("rank").collect()
    assert [(r["symbol"], r["hour"], round(r["hourly_volume_usd"], 6), r["hourly_trade_count"]) for r in hours] == [
        ("AAAUSD", dt.datetime(2026, 6, 1, 1), 710.0, 2), ("AAAUSD", dt.datetime(2026, 6, 1, 0), 304.0, 2)]


def test_null_time_and_zero_quantity(spark):
    rows = _rows(spark, {"Z-trades-2026-06.csv": [
        (1, 5.0, 0.0, 0.0, 1780272000000000, True, True),
        (2, 6.0, 0.0, 0.0, 1780272001000000, True, True),
        (3, 7.0, 1.0, 7.0, None, True, True),
    ]})
    t = H.enrich_trades(rows)
    vw = by_key(H.monthly_vwap(t), "symbol", "trade_month")
    assert vw[("Z", "2026-06")]["vwap"] is None  # zero quantity: no VWAP
    assert vw[("Z", None)]["vwap"] == 7.0  # NULL times form their own group
    assert [r["trade_month"] for r in H.monthly_ohlcv(t).collect()] == ["2026-06"]


def test_quality_checks(spark):
    rows = _rows(spark, {
        "Q-trades-2026-06.csv": [
            (1, 5.0, 1.0, 5.0, 1780272000000000, True, True),
            (1, 5.0, 1.0, 5.0, 1780272000000000, True, True),
            (2, None, 0.0, None, 1782864000000000, None, None),
            (None, 1.0, 1.0, 1.0, None, True, True),
        ],
        "Q-trades-2026-06 (1).csv": [(1, 5.0, 1.0, 5.0, 1780272000000000, True, True)],
        "Q-trades-2026-05.csv": [(2, 5.5, 0.0, None, 1780272000000000, None, None)],
    })
    v = by_key(Q.validate_trade_files(rows), "file_name")["Q-trades-2026-06.csv"]
    assert (v["rows"], v["null_trade_id"], v["null_price"], v["null_time"], v["zero_quantity"], v["repeated_rows"], v["outside_month"]) == (
        4, 1, 1, 1, 1, 1, 1)
    d = by_key(Q.duplicate_trades(rows), "symbol", "trade_id")
    assert (d[("Q", 1)]["copies"], d[("Q", 1)]["files"], d[("Q", 1)]["differing"]) == (3, 2, False)
    assert (d[("Q", 2)]["copies"], d[("Q", 2)]["files"], d[("Q", 2)]["differing"]) == (2, 2, True)
    reasons = sorted(r["reason"] or "" for r in Q.split_quarantine(rows).collect())
    assert reasons.count("") == 4 and "missing_price" in reasons and "missing_trade_id" in reasons


def test_csv_source_and_batch_views(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "AAAUSD-trades-2026-06.csv"), "w") as f:
        f.write("\n".join(",".join(str(v) for v in r) for r in AAA) + "\n")
        f.write("6,abc,1.0,1.0,1780272003000000,True,True\n")  # unparsable price
    with open(os.path.join(root, "BBBUSD-trades-2026-06.csv"), "w") as f:
        f.write("\n".join(",".join(str(v) for v in r) for r in BBB) + "\n")
    open(os.path.join(root, "CCCUSD-trades-2026-06.csv"), "w").close()  # an empty file
    rows = read_trade_csv(spark, root)
    assert rows.count() == 8
    bad = rows.filter(F.col("trade_id") == 6).collect()[0]
    assert bad["price"] is None and bad["file_name"] == "AAAUSD-trades-2026-06.csv"
    out = tempfile.mkdtemp(prefix="views-")
    counts = {r["view"]: r["rows"] for r in batch_views_from_csv(spark, root, out).collect()}
    assert counts == {"summary": 2, "vwap": 3, "volatility": 3, "liquidity_metrics": 3, "monthly_ohlcv": 3,
                      "top_trades": 8, "top_hourly_volume": 4}
    again = {r["view"]: r["rows"] for r in batch_views_from_csv(spark, root, out).collect()}
    assert again == counts  # a rerun replaces its output
    assert {"symbol=AAAUSD", "symbol=BBBUSD"} <= set(os.listdir(os.path.join(out, "summary")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_views_equal_direct_operators(spark, scale):
    from support import assert_same_rows, data_dir
    from tapelake.plans.history_jobs import run_batch_views
    from tapelake.sources.trade_files import read_trade_tape

    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    rows = read_trade_tape(spark, root)
    out = tempfile.mkdtemp(prefix="views-")
    run_batch_views(spark, rows, out).collect()
    t = H.enrich_trades(rows)
    direct = {
        "summary": H.symbol_summary(t), "vwap": H.monthly_vwap(t), "volatility": H.monthly_volatility(t),
        "liquidity_metrics": H.monthly_liquidity(t), "monthly_ohlcv": H.monthly_ohlcv(t),
        "top_trades": H.top_trades(t, 10), "top_hourly_volume": H.top_hourly_volume(t, 10),
    }
    for name, want in direct.items():
        got = spark.read.parquet(os.path.join(out, name)).select(*want.columns)
        assert_same_rows(got.columns, got.collect(), want.columns, want.collect(), rel=1e-6)


def test_repeated_lines_with_odd_values(spark):
    nan = float("nan")
    rows = _rows(spark, {"R-trades-2026-06.csv": [
        (1, 5.0, 0.0, None, 1780272000000000, True, None),
        (1, 5.0, -0.0, None, 1780272000000000, True, None),  # equal to the row above when grouped
        (2, nan, 1.0, 1.0, 1780272000000000, False, True),
        (2, nan, 1.0, 1.0, 1780272000000000, False, True),
        (None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
        (3, 1.0, 1.0, 1.0, 1780272000000000, True, True),
    ]})
    v = Q.validate_trade_files(rows).collect()[0]
    direct = rows.groupBy(*rows.columns).count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert v["repeated_rows"] == direct == 3 and v["rows"] == 7


def test_union_keeps_duplicates_by_name(spark):
    from tapelake.sources.trade_files import union_trades

    a = _rows(spark, {"A-trades-2026-06.csv": AAA[:2]})
    b = _rows(spark, {"A-trades-2026-06.csv": AAA[:1]}).select(*reversed(a.columns))
    u = union_trades(a, b)
    assert u.columns == a.columns and u.count() == 3
    assert u.filter(F.col("trade_id") == 1).count() == 2
