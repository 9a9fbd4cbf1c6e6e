"""Physical plan shape: pruned scans, pushed filters, hash aggregates, group limits, no Python."""

import pytest

from tapelake.plans.catalog import JOBS


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_statistics_single_hash_aggregate(spark, sf001):
    p = plan(JOBS["monthly_market_report"](spark, sf001))
    assert "SortAggregate" not in p and "HashAggregate" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_duplicate_check_stays_hash_based(spark, sf001):
    p = plan(JOBS["duplicate_trades"](spark, sf001))
    assert "SortAggregate" not in p and "ObjectHashAggregate" not in p


@pytest.mark.parametrize("name", ["top_trades"])
def test_group_limit_before_shuffle(spark, sf001, name):
    p = plan(JOBS[name](spark, sf001))
    assert p.count("WindowGroupLimit") >= 2


def test_scan_prunes_columns_and_pushes_month_range(spark, sf001):
    p = plan(JOBS["baselines_for_month"](spark, sf001))
    assert "GreaterThanOrEqual(trade_time," in p and "LessThan(trade_time," in p
    p = plan(JOBS["trade_count"](spark, sf001))
    assert "ReadSchema: struct<>" in p  # a row count reads no column at all


def test_top_hourly_is_take_ordered(spark, sf001):
    p = plan(JOBS["top_hourly_volume"](spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_history_replay_trims_writes_before_shuffle(spark, sf001):
    from tapelake.operators import live as L

    log = spark.read.parquet(f"{sf001}/speed_log.parquet")
    p = plan(L.holder_spans(log, 1782867600, 1783123200))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("name", [ "liquidity_health", "vwap_deviation", "contagion_scores", "contagion_all_pairs", "live_ticker"])
def test_expired_items_are_skipped_by_the_scan(spark, sf001, name):
    assert "GreaterThan(ttl," in plan(JOBS[name](spark, sf001))


def test_hot_symbol_is_spread_when_the_watchlist_is_not_broadcast(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(JOBS["liquidity_health"](spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("Exchange hashpartitioning(symbol" in line and "timestamp" in line for line in p.splitlines())


def test_latest_baselines_read_the_tape_once(spark, sf001):
    from tapelake.operators.baselines import latest_month_baselines
    from tapelake.operators.history import monthly_market_report
    from tapelake.plans.common import trades

    defaults = spark.read.parquet(f"{sf001}/baseline_defaults.parquet")
    p = plan(latest_month_baselines(monthly_market_report(trades(spark, sf001)), defaults))
    assert sum("trade_tape.parquet" in line for line in p.splitlines()) == 1
