"""Risk figures from price history: deepest falls, and shocks that spread between symbols.

Prices are read from usable trades: those with a time and a finite price above
0, ordered by time, then trade id, then price, NULL first.  Repeated rows and
row order change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.columns import MICROS_PER_HOUR, is_finite, stage_small
from tapelake.operators.history import first_and_last

#: Margin for rounding when hours are ruled out by bounds on their falls.
_MARGIN = 1e-9


def priced_trades(trades: DataFrame) -> DataFrame:
    """Usable trades as ``symbol, trade_time, trade_id, price, hour``, the hour counted from the epoch."""
    usable = F.col("trade_time").isNotNull() & is_finite("price") & (F.col("price") > 0)
    hour = F.floor(F.col("trade_time") / F.lit(MICROS_PER_HOUR))
    return trades.filter(usable).select("symbol", "trade_time", "trade_id", "price", hour.alias("hour"))


def _fall(peak, price):
    return (peak - price) / peak


def price_drawdowns(trades: DataFrame) -> DataFrame:
    """Per symbol: the deepest fall from an earlier peak, and when the price was back at that peak.

    Hourly extremes bound the falls of each hour, so trades are put in order
    only for hours that may hold a symbol's deepest fall, each hour on its own.
    A symbol whose price never falls has a drawdown of 0 and no other figures.
    """
    rows = priced_trades(trades)
    before = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("symbol", "hour").agg(F.max("price").alias("high"), F.min("price").alias("low"))
    hours = hours.withColumn("peak_before", F.max("high").over(before))
    at_most = _fall(F.greatest("peak_before", "high"), F.col("low"))
    at_least = F.coalesce(_fall(F.col("peak_before"), F.col("low")), F.lit(0.0))
    bounds = hours.withColumn("_least", F.max(at_least).over(Window.partitionBy("symbol")))
    deepest_hours = stage_small(bounds.filter(at_most + _MARGIN >= F.col("_least")).select("symbol", "hour", "peak_before"), 1_000_000)

    so_far = Window.partitionBy("symbol", "hour").orderBy("trade_time", "trade_id", "price").rowsBetween(Window.unboundedPreceding, 0)
    falls = rows.join(deepest_hours, ["symbol", "hour"]).withColumn("peak", F.greatest("peak_before", F.max("price").over(so_far)))
    place = [F.col("trade_time"), F.col("trade_id"), F.col("price")]
    worst = falls.groupBy("symbol").agg(F.min(F.struct((-_fall(F.col("peak"), F.col("price"))).alias("rise"), *place, "peak")).alias("trough"))
    worst = stage_small(worst, 1_000_000)

    fell = F.col("trough.rise") < 0
    trough = F.struct("trough.trade_time", "trough.trade_id", "trough.price")
    at_peak = rows.join(worst.filter(fell), "symbol").filter(F.col("price") >= F.col("trough.peak"))
    times = at_peak.groupBy("symbol").agg(
        F.min("trade_time").alias("peak_time"),
        F.min(F.when(F.struct(*place) > trough, F.col("trade_time"))).alias("recovered_time"),
    )
    return worst.join(times, "symbol", "left").select(
        "symbol",
        F.abs("trough.rise").alias("drawdown"),
        F.when(fell, F.col("trough.peak")).alias("peak_price"),
        "peak_time",
        F.when(fell, F.col("trough.price")).alias("trough_price"),
        F.when(fell, F.col("trough.trade_time")).alias("trough_time"),
        "recovered_time",
    )


def hourly_returns(trades: DataFrame, first: int, end: int) -> DataFrame:
    """``symbol, hour, ret`` for each hour from ``first`` up to ``end``, in hours since the epoch.

    The return is the logarithm of the price at the hour's end over that at its
    start, each the price of the last trade before that moment.  An hour
    without trades returns 0; hours before a symbol's first trade have no row.
    """
    before = F.lit(first - 1).cast("bigint")
    rows = priced_trades(trades).filter(F.col("hour") < end).withColumn("hour", F.greatest("hour", before))
    closes = first_and_last(rows, ["symbol", "hour"]).select("symbol", "hour", F.col("last.price").alias("close"))
    grid = closes.select("symbol").distinct().withColumn("hour", F.explode(F.sequence(before, F.lit(end - 1).cast("bigint"))))
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    prices = grid.join(closes, ["symbol", "hour"], "left").withColumn("price", F.last("close", ignorenulls=True).over(by_hour))
    returns = prices.withColumn("ret", F.ln(F.col("price") / F.lag("price").over(by_hour)))
    return returns.filter(F.col("ret").isNotNull()).select("symbol", "hour", "ret")


def shock_contagion(returns: DataFrame, symbols: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Per ordered pair of ``symbols``: how often a shock in one is followed by a shock in the other an hour later.

    A shock is an hour whose return is more than ``deviations`` standard
    deviations of its symbol's returns away from 0.  ``shocks`` counts the
    source's shocks with a return of the target in the next hour.
    ``usual_share`` is the target's share of shocks over all its hours.
    """
    spread = returns.groupBy("symbol").agg((deviations * F.stddev_samp("ret")).alias("_limit"))
    shock = F.coalesce(F.abs("ret") > F.col("_limit"), F.lit(False)).alias("shock")
    hours = stage_small(returns.join(spread, "symbol").select("symbol", "hour", shock))
    sources = hours.filter("shock").select(F.col("symbol").alias("source"), (F.col("hour") + 1).alias("hour"))
    targets = hours.select(F.col("symbol").alias("target"), "hour", "shock")
    followed = sources.join(targets, "hour").groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("shocks"), F.count_if("shock").alias("followed")
    )
    usual = targets.groupBy("target").agg((F.count_if("shock") / F.count(F.lit(1))).alias("usual_share"))
    names = symbols.select("symbol").distinct()
    # One row per pair is the result itself, and the watched symbols are few.
    pairs = names.withColumnRenamed("symbol", "source").join(names.withColumnRenamed("symbol", "target"), F.col("source") != F.col("target"))
    shocks, hits = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("shocks", "followed"))
    return pairs.join(followed, ["source", "target"], "left").join(usual, "target", "left").select(
        "source", "target", shocks.alias("shocks"), hits.alias("followed"),
        F.try_divide(hits, shocks).alias("followed_share"), "usual_share",
    )
