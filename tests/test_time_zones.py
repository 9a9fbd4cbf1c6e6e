"""Calendar keys are UTC whatever the session time zone is."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tapelake.plans.catalog import JOBS
from tapelake.plans.history_jobs import run_batch_views
from tapelake.sources.trade_files import read_trade_tape


def _as_text(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", ["enrich_trades", "monthly_ohlcv", "hourly_volume", "top_trades", "live_ticker",
                                  "liquidity_health_history"])
def test_same_result_in_other_zones(spark, sf001, name):
    utc = _as_text(JOBS[name](spark, sf001))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _as_text(JOBS[name](spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_rollup_months_in_other_zone(spark, sf001):
    rows = read_trade_tape(spark, sf001)
    out_utc, out_other = tempfile.mkdtemp(prefix="tz-"), tempfile.mkdtemp(prefix="tz-")
    run_batch_views(spark, rows, out_utc).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        run_batch_views(spark, rows, out_other).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for view in ["vwap", "monthly_ohlcv"]:
        a = sorted((tuple(r) for r in spark.read.parquet(f"{out_utc}/{view}").collect()), key=repr)
        b = sorted((tuple(r) for r in spark.read.parquet(f"{out_other}/{view}").collect()), key=repr)
        assert a == b
