"""Price bars per symbol by minute, hour and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, stage
from tapelake.operators.live import LAST_TIMESTAMP_MS, upsert_latest

#: Bars and their length in microseconds; each is merged from the one before.
BARS = {"minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}
BAR_COLUMNS = ["bar", "symbol", "start", "open", "high", "low", "close", "volume", "value", "trades"]


def joined_market(trades: DataFrame, log: DataFrame, live_from: int) -> DataFrame:
    """One series of trades, ``symbol, time, trade_id, price, quantity``: history up to a moment, stored live items from then on.

    ``live_from`` is in epoch microseconds, as is ``time``.  Historical trades
    need a time, a price and a quantity; repeated rows stay.  Live items are
    the latest write per symbol and millisecond, also expired ones; those whose
    time is too far off for a timestamp are left out.
    """
    usable = F.col("price").isNotNull() & F.col("quantity").isNotNull() & (F.col("trade_time") < live_from)
    past = trades.filter(usable).select("symbol", F.col("trade_time").alias("time"), "trade_id", "price", "quantity")
    in_range = (F.col("timestamp") >= live_from // 1000) & (F.col("timestamp") < LAST_TIMESTAMP_MS)
    items = upsert_latest(log.filter(in_range).select("symbol", "timestamp", "seq", "updated_at", "price", "quantity"))
    live = items.select("symbol", (F.col("timestamp") * 1000).alias("time"), F.lit(None).cast("bigint").alias("trade_id"), "price", "quantity")
    return past.unionByName(live)


def price_bars(trades: DataFrame) -> DataFrame:
    """Bars of every length in :data:`BARS` that hold a trade, in the columns of :data:`BAR_COLUMNS`.

    ``trades`` come as from :func:`joined_market`.  Open and close are the
    prices of the first and last trade by time, then trade id, then price, NULL
    first.  Trades are reduced to minutes once, before anything is shuffled;
    hours are merged from minutes and days from hours.
    """
    trade = F.struct("time", "trade_id", "price")
    parts = trades.select(
        "symbol", F.col("time").alias("start"), trade.alias("first"), trade.alias("last"), F.col("price").alias("high"),
        F.col("price").alias("low"), F.col("quantity").alias("volume"), (F.col("price") * F.col("quantity")).alias("value"), F.lit(1).alias("trades"),
    )
    bars = []
    for bar, length in BARS.items():
        start = (F.floor(F.col("start") / F.lit(length)) * length).alias("start")
        parts = stage(parts.groupBy("symbol", start).agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.sum("volume").alias("volume"), F.sum("value").alias("value"), F.sum("trades").alias("trades"),
        ))
        bars.append(parts.withColumn("bar", F.lit(bar)))
    every = reduce(DataFrame.unionByName, bars).withColumn("start", F.timestamp_micros("start"))
    return every.withColumn("open", F.col("first.price")).withColumn("close", F.col("last.price")).select(*BAR_COLUMNS)
