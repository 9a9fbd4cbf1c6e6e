"""Drawdowns, shocks, price bars and agreed trades on hand-computed rows (all made up for the tests)."""

import math
import random
import tempfile

import pytest

from tapelake.operators import candles as C
from tapelake.operators import quality as Q
from tapelake.operators import risk as R
from tapelake.operators.live import rolling_metrics
from tapelake.plans.history_jobs import clean_history_job

HOUR = 3_600_000_000
TRADE = "symbol string, trade_time bigint, trade_id bigint, price double"
FILE = "file_name string, trade_id bigint, price double, quantity double, quote_quantity double, trade_time bigint, is_buyer_maker boolean, is_best_match boolean"


def drawdown(trades):
    """The same figures from one loop over all trades in order."""
    trades = sorted(trades, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2]))
    peak, best = 0.0, (0.0, None)
    for i, (_, _, price) in enumerate(trades):
        peak = max(peak, price)
        if (peak - price) / peak > best[0]:
            best = ((peak - price) / peak, (i, peak))
    if best[1] is None:
        return (0.0, None, None, None, None, None)
    i, peak = best[1]
    back = [t for t, _, p in trades[i + 1 :] if p >= peak]
    return (best[0], peak, next(t for t, _, p in trades if p == peak), trades[i][2], trades[i][0], back[0] if back else None)


def test_drawdowns_equal_one_pass_in_order(spark):
    rng, data = random.Random(5), []
    for n in range(30):
        price = 50.0
        for _ in range(rng.choice([1, 2, 40, 200])):
            price = max(1.0, price + rng.choice([-3, -1, 0, 1, 3]))
            data.append((f"S{n}", rng.randrange(-2, 9) * HOUR + rng.randrange(5), rng.choice([None, 1, 2]), price))
    data += data[::3] + [("UP", 1, 1, 1.0), ("UP", HOUR, 1, 2.0)]
    unusable = [("S0", None, 1, 1e9), ("S0", 5, 1, math.nan), ("S0", 5, 1, math.inf), ("S0", 5, 1, 0.0), ("NONE", 5, 1, -1.0)]
    found = R.price_drawdowns(spark.createDataFrame(data + unusable, TRADE)).collect()
    got = {r["symbol"]: tuple(r)[1:] for r in found}
    assert got == {s: drawdown([t[1:] for t in data if t[0] == s]) for s in {t[0] for t in data}}
    assert got["UP"][0] == 0.0 and len(found) == 31


def test_a_shock_is_followed_in_the_next_hour_only(spark):
    """A jumps at hour 20, B an hour later; C has one trade before the period and never moves."""
    data = [("A", 0, 1, 10.0), ("A", 20 * HOUR + 5, 1, 20.0), ("B", 0, 1, 10.0), ("B", 21 * HOUR, 1, 30.0), ("C", -50 * HOUR, 1, 7.0)]
    returns = R.hourly_returns(spark.createDataFrame(data, TRADE), 0, 40)
    by_hour = {(r["symbol"], r["hour"]): r["ret"] for r in returns.collect()}
    assert len([k for k in by_hour if k[0] == "A"]) == 39 and len([k for k in by_hour if k[0] == "C"]) == 40
    assert by_hour["A", 20] == pytest.approx(math.log(2)) and by_hour["A", 21] == 0.0
    names = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "symbol string")
    got = {(r["source"], r["target"]): tuple(r)[2:] for r in R.shock_contagion(returns, names).collect()}
    assert len(got) == 12
    assert got["A", "B"] == (1, 1, 1.0, pytest.approx(1 / 39))
    assert got["B", "A"] == (1, 0, 0.0, pytest.approx(1 / 39))
    assert got["A", "C"] == (1, 0, 0.0, 0.0) and got["C", "A"] == (0, 0, None, pytest.approx(1 / 39))
    assert got["A", "D"] == (0, 0, None, None)


def test_bars_add_up_and_open_with_the_first_trade(spark):
    trades = [("A", 5, None, 3.0, 1.0), ("A", 5, 1, 2.0, 1.0), ("A", 61_000_000, 2, 9.0, 2.0), ("A", HOUR, 3, 4.0, 1.0), ("A", -1, 4, 6.0, 1.0)]
    found = C.price_bars(spark.createDataFrame(trades, "symbol string, time bigint, trade_id bigint, price double, quantity double")).collect()
    bars = {(r["bar"], int(r["start"].timestamp())): tuple(r)[3:] for r in found}
    assert bars["minute", 0] == (3.0, 3.0, 2.0, 2.0, 2.0, 5.0, 2)
    assert bars["hour", 0] == (3.0, 9.0, 2.0, 9.0, 4.0, 23.0, 3)
    assert bars["day", 0] == (3.0, 9.0, 2.0, 4.0, 5.0, 27.0, 4)
    assert bars["day", -86400][-1] == 1 and len(bars) == 4 + 3 + 2


def test_agreed_trades_and_rows_kept_apart_add_up(spark):
    def row(file, i, price, time=1_776_000_000_000_000):
        return (f"{file}.csv", i, price, 1.0, None, time, True, True)

    rows = [row("A-1", 1, 5.0), row("A-1", 1, 5.0), row("A-1 (1)", 1, 5.0), row("A-1", 1, None), row("A-1", 2, 5.0), row("A-2", 2, 6.0),
            row("A-1", 3, math.nan), row("A-2", 3, math.nan), row("B-1", 2, 6.0), row("A-1", None, 5.0), row("B-1", 4, 1.0), row("B-1", 4, math.nan)]
    for factor in (1, 2):
        clean, apart = Q.agreed_trades(spark.createDataFrame(rows * factor, FILE))
        got = {(r["symbol"], r["trade_id"]): (r["copies"], r["files"]) for r in clean.collect()}
        assert got == {("A", 1): (3 * factor, 2), ("A", 3): (2 * factor, 2), ("B", 2): (factor, 1)}
        reasons = sorted(r["reason"] for r in apart.collect())
        assert reasons == sorted((["conflict"] * 4 + ["missing_price", "missing_trade_id"]) * factor)


def test_clean_history_is_stored_by_symbol_and_month(spark, odd):
    out = tempfile.mkdtemp(prefix="clean-")
    copies = clean_history_job(spark, odd, out).groupBy().sum("copies").first()[0]
    assert copies + spark.read.parquet(f"{out}/quarantine").count() == spark.read.parquet(f"{odd}/trade_tape.parquet").count()
    assert {"month", "of_symbol"} <= set(spark.read.parquet(f"{out}/trades").columns)


def test_windows_are_merged_from_panes(spark):
    items = spark.range(10).selectExpr("'A' AS symbol", "id * 30000 AS timestamp", "1.0D AS quantity", "2.0D AS volume_usd")
    plan = rolling_metrics(items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Expand") < plan.rindex("Aggregate")
    with pytest.raises(ValueError):
        rolling_metrics(items, 5, 2)
