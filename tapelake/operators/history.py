"""Historical trade views: enrichment, per-symbol and per-month statistics, top-N.

All monthly statistics come from one ``groupBy(symbol, trade_month)`` so that a
job needing several views shuffles the trades once; projecting a subset of the
columns lets Catalyst prune the unused aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.columns import is_finite, stage_small, symbol_from_file, utc_date, utc_hour, utc_month, whole_seconds
from tapelake.operators.topn import top_n_per_group


def first_and_last(trades: DataFrame, by: list[str]) -> DataFrame:
    """The ``first`` and ``last`` trade of each group, as structs of time, trade id and price.

    Trades are ordered by time, then trade id, then price, NULL first, so the
    row order never matters, not even between copies of a trade that disagree.
    A hash aggregate finds each group's first and last moment; only trades at
    those moments are compared in full.  Trades without a time are left out.
    """
    rows = trades.filter(F.col("trade_time").isNotNull()).select(*by, "trade_time", "trade_id", "price")
    names = [F.col(c).alias(f"_{c}") for c in by]
    ends = rows.groupBy(*by).agg(F.min("trade_time").alias("_from"), F.max("trade_time").alias("_to")).select(*names, "_from", "_to")
    ends = stage_small(ends, 1_000_000)
    same = _same(by) & F.col("trade_time").isin(F.col("_from"), F.col("_to"))
    trade = F.struct(F.col("trade_time").alias("time"), "trade_id", "price")
    return stage_small(rows.join(ends, same).groupBy(*by).agg(F.min(trade).alias("first"), F.max(trade).alias("last")))


def enrich_trades(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trade rows (``file_name`` plus the file's columns) with symbol, event time, calendar keys and value.

    ``ts`` keeps microseconds; ``trade_month`` and ``hour`` are UTC.  Every
    derived column is NULL when its inputs are.  ``trade_time`` (epoch
    microseconds) is kept for ordering inside a month; columns in ``keep`` stay too.
    """
    return rows.select(
        *keep,
        symbol_from_file("file_name").alias("symbol"),
        "trade_id",
        "price",
        "quantity",
        F.timestamp_micros("trade_time").alias("ts"),
        utc_date("trade_time").alias("trade_date"),
        utc_month("trade_time").alias("trade_month"),
        utc_hour("trade_time").alias("hour"),
        (F.col("price") * F.col("quantity")).alias("trade_value"),
        "trade_time",
    )


ENRICHED_COLUMNS = ["symbol", "trade_id", "price", "quantity", "ts", "trade_date", "trade_month", "hour", "trade_value"]


def trade_count(rows: DataFrame) -> DataFrame:
    """Number of trade rows, repeated rows and rows with NULL cells included."""
    return rows.groupBy().agg(F.count(F.lit(1)).alias("trades"))


def symbol_summary(trades: DataFrame) -> DataFrame:
    """Per symbol over all months: trade count, price mean/min/max, total quantity and value."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.avg("price").alias("average_price"),
        F.min("price").alias("minimum_price"),
        F.max("price").alias("maximum_price"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("trade_value").alias("total_trade_value"),
    )


def monthly_stats(trades: DataFrame) -> DataFrame:
    """Every per-(symbol, month) statistic in one aggregate.

    Rows with a NULL month form their own group.  ``volume`` is base quantity;
    ``vwap`` is total value over total quantity, NULL when that quantity is 0
    or NULL.
    """
    # Group on the month's first day (an int-backed date) and format it after
    # the aggregate: hashing a date is cheaper than hashing a string per row.
    keyed = trades.select(
        "symbol", "price", "quantity", "trade_value",
        F.trunc(utc_date("trade_time"), "MM").alias("_month"),
    )
    stats = keyed.groupBy("symbol", "_month").agg(
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("quantity").alias("volume"),
        F.try_divide(F.sum("trade_value"), F.sum("quantity")).alias("vwap"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_value").alias("total_value"),
        F.avg("trade_value").alias("mean_value"),
        F.max("trade_value").alias("largest"),
        F.stddev_samp("price").alias("price_stddev"),
        F.var_samp("price").alias("price_variance"),
        F.stddev_samp("trade_value").alias("value_stddev"),
    )
    return stats.select("symbol", F.date_format("_month", "yyyy-MM").alias("trade_month"), *stats.columns[2:])


def monthly_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and month."""
    return monthly_stats(trades).select("symbol", "trade_month", "vwap")


def monthly_volatility(trades: DataFrame) -> DataFrame:
    """Sample deviation and variance of price levels, and mean and sample deviation of value."""
    return monthly_stats(trades).select(
        "symbol",
        "trade_month",
        "price_stddev",
        "price_variance",
        F.col("mean_value").alias("avg_trade_value"),
        F.col("value_stddev").alias("trade_value_stddev"),
    )


def monthly_liquidity(trades: DataFrame) -> DataFrame:
    """Trade count and total, mean and largest trade value per symbol and month."""
    return monthly_stats(trades).select(
        "symbol",
        "trade_month",
        F.col("trades").alias("number_of_trades"),
        F.col("total_value").alias("total_trade_value"),
        F.col("mean_value").alias("average_trade_value"),
        F.col("largest").alias("largest_trade_value"),
    )


def with_ends(groups: DataFrame, ends: DataFrame, by: list[str]) -> DataFrame:
    """``groups`` with the ``first`` and ``last`` trade of each, from :func:`first_and_last` by the same columns."""
    ends = ends.select(*[F.col(c).alias(f"_{c}") for c in by], "first", "last")
    return groups.join(ends, _same(by), "left").drop(*[f"_{c}" for c in by])


def with_open_close(monthly: DataFrame, ends: DataFrame) -> DataFrame:
    """``monthly`` with the prices of each month's first and last trade as ``open`` and ``close``."""
    joined = with_ends(monthly, ends, ["symbol", "trade_month"])
    return joined.withColumn("open", F.col("first.price")).withColumn("close", F.col("last.price")).drop("first", "last")


def _timed_months(trades: DataFrame) -> DataFrame:
    """Monthly statistics with open and close; trades without a time are left out."""
    timed = trades.filter(F.col("trade_time").isNotNull())
    return with_open_close(monthly_stats(timed), first_and_last(timed, ["symbol", "trade_month"]))


def monthly_ohlcv(trades: DataFrame) -> DataFrame:
    """Open, high, low, close and base volume per symbol and month (trades without a time left out)."""
    return _timed_months(trades).select("symbol", "trade_month", "open", "high", "low", "close", "volume")


MARKET_REPORT_COLUMNS = [
    "symbol", "trade_month", "open", "high", "low", "close", "volume", "vwap", "trades",
    "total_value", "mean_value", "largest", "price_stddev", "price_variance", "value_stddev",
]


def monthly_market_report(trades: DataFrame) -> DataFrame:
    """One combined row per symbol and month: OHLCV, VWAP, liquidity and volatility."""
    return _timed_months(trades).select(*MARKET_REPORT_COLUMNS)


def hourly_volume(trades: DataFrame) -> DataFrame:
    """Trade value and count per symbol and UTC clock hour."""
    return trades.groupBy("symbol", "hour").agg(
        F.sum("trade_value").alias("hourly_volume_usd"),
        F.count(F.lit(1)).alias("hourly_trade_count"),
    )


def top_hourly_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest symbol-hours by value across all symbols (one symbol may take every place).

    ``orderBy(...).limit(k)`` plans as a distributed take-ordered: each task keeps
    its own top ``k`` and only those reach the final merge.
    """
    order = [F.col("hourly_volume_usd").desc_nulls_last(), F.col("symbol").asc_nulls_last(), F.col("hour").asc_nulls_last()]
    top = hourly_volume(trades).orderBy(*order).limit(k)
    # At most k rows remain, so a single window partition is fine here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "symbol",
        "hour",
        "hourly_volume_usd",
        "hourly_trade_count",
    )


def top_trades(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest trades by value per symbol across all months; ties never share a rank.

    Ties on value are broken by trade id (NULL first).  The candidates are cut
    down by hash aggregation first (see :mod:`tapelake.operators.topn`), so
    neither the whole input nor a hot symbol is ever sorted.
    """
    rows = trades.select("symbol", "trade_id", "price", "quantity", "trade_value", "trade_time")
    return (
        top_n_per_group(
            rows,
            ["symbol"],
            "trade_value",
            [F.col("trade_id").asc_nulls_first()],
            n,
            hash_cols=["trade_id", "trade_time", "price", "quantity"],
        )
        .select("symbol", "rank", "trade_id", "price", "quantity", "trade_value", whole_seconds("trade_time").alias("timestamp"))
    )


def watchlist_trades(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trades whose symbol equals a watched symbol exactly.

    A left-semi join: the planner broadcasts the watchlist when its measured
    size is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    return trades.join(watchlist.select("symbol"), "symbol", "left_semi").select(
        "symbol", "trade_id", "ts", "price", "quantity", "trade_value"
    )


def daily_closes(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: the price of its last trade at a finite price above 0.

    The last trade has the largest time, then trade id (NULL lowest), then
    price.
    """
    usable = F.col("trade_time").isNotNull() & is_finite("price") & (F.col("price") > 0)
    rows = trades.filter(usable).withColumn("day", utc_date("trade_time"))
    return first_and_last(rows, ["symbol", "day"]).select("symbol", "day", F.col("last.price").alias("close"))


def daily_returns(closes: DataFrame) -> DataFrame:
    """Logarithm of a day's close over the previous calendar day's; days without both have no row."""
    w = Window.partitionBy("symbol").orderBy("day")
    before = closes.withColumn("_day", F.lag("day").over(w)).withColumn("_close", F.lag("close").over(w))
    return before.filter(F.date_add("_day", 1) == F.col("day")).select(
        "symbol", "day", F.ln(F.col("close") / F.col("_close")).alias("ret")
    )


def return_correlation(returns: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair: days on which both symbols have a return, and the Pearson correlation over those days.

    The correlation is NULL with fewer than two days or a symbol whose returns are all equal.
    """
    a = returns.select(F.col("symbol").alias("symbol_a"), "day", F.col("ret").alias("_a"))
    b = returns.select(F.col("symbol").alias("symbol_b"), "day", F.col("ret").alias("_b"))
    varied = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    stats = pairs.join(a, "symbol_a").join(b, ["symbol_b", "day"]).groupBy("pair").agg(
        F.count(F.lit(1)).alias("_days"), F.when(varied, F.corr("_a", "_b")).alias("correlation")
    )
    return pairs.select("pair").join(stats, "pair", "left").select(
        "pair", F.coalesce("_days", F.lit(0)).alias("days"), "correlation"
    )


# ---------------------------------------------------------------------------
# One pass for many views: an hourly rollup and views derived from it.
# ---------------------------------------------------------------------------


def hourly_rollup(trades: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (``by``, symbol, hour): the partial statistics the batch views can be merged from."""
    return partial_stats(trades, [*by, "symbol", "hour"])


def standout_trades(trades: DataFrame, hourly: DataFrame, n: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """The few trades that views need in full: each symbol's ``n`` largest, and each month's first and last.

    ``hourly`` is the :func:`hourly_rollup` of ``trades`` by the same columns.
    It saves a pass over the trades: the ``n``-th largest of a symbol's hourly
    maxima is reached by ``n`` trades, so no smaller trade is among the
    largest, and the hours' first and last moments give those of the months.
    A few other trades may be in the result.
    """
    group = [*by, "symbol"]
    nth = Window.partitionBy(*group).orderBy(F.col("v_max").desc())
    floors = hourly.filter(F.col("v_max").isNotNull()).withColumn("_r", F.row_number().over(nth)).filter(F.col("_r") == n)
    months = hourly.withColumn("_month", utc_month(F.unix_micros("hour"))).groupBy(*group, "_month").agg(F.min("t_min").alias("_from"), F.max("t_max").alias("_to"))
    limits = months.join(floors.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("v_max").alias("_floor")), _same(group), "left")
    limits = stage_small(limits.select(*[F.col(c).alias(f"_{c}") for c in group], "_month", "_from", "_to", "_floor"), 1_000_000)
    rows = trades.select(*group, "trade_id", "price", "quantity", "trade_value", "trade_time", "trade_month")
    wanted = F.col("_floor").isNull() | (F.col("trade_value") >= F.col("_floor")) | F.col("trade_time").isin(F.col("_from"), F.col("_to"))
    return rows.join(limits, _same(group) & F.col("trade_month").eqNullSafe(F.col("_month"))).filter(wanted).select(*rows.columns)


def _same(columns: list[str]):
    """Equality of ``columns`` with those of the same name after an underscore, NULL equal to NULL."""
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return same


def ends_of_months(standouts: DataFrame) -> DataFrame:
    """The columns of :func:`first_and_last` per symbol and month, from :func:`standout_trades`."""
    trade = F.struct(F.col("trade_time").alias("time"), "trade_id", "price")
    return standouts.filter(F.col("trade_time").isNotNull()).groupBy("symbol", "trade_month").agg(F.min(trade).alias("first"), F.max(trade).alias("last"))


def views_from_parts(hourly: DataFrame, standouts: DataFrame, n: int = 10, k: int = 10) -> dict[str, DataFrame]:
    """The seven historical views, merged from one or more parts of hourly statistics and standout trades."""
    monthly = stage_small(monthly_from_hourly(hourly))
    dated = with_open_close(monthly.filter(F.col("trade_month").isNotNull()), ends_of_months(standouts))
    largest = Window.partitionBy("symbol").orderBy(F.col("trade_value").desc_nulls_last(), F.col("trade_id").asc_nulls_first())
    ranked = standouts.withColumn("rank", F.row_number().over(largest)).filter(F.col("rank") <= n)
    return {
        "summary": summary_from_hourly(hourly),
        "vwap": monthly.select("symbol", "trade_month", "vwap"),
        "volatility": monthly.select(
            "symbol", "trade_month", "price_stddev", "price_variance",
            F.col("mean_value").alias("avg_trade_value"), F.col("value_stddev").alias("trade_value_stddev"),
        ),
        "liquidity_metrics": monthly.select(
            "symbol", "trade_month", F.col("trades").alias("number_of_trades"),
            F.col("total_value").alias("total_trade_value"), F.col("mean_value").alias("average_trade_value"),
            F.col("largest").alias("largest_trade_value"),
        ),
        "monthly_ohlcv": dated.select("symbol", "trade_month", "open", "high", "low", "close", "volume"),
        "top_trades": ranked.select("symbol", "rank", "trade_id", "price", "quantity", "trade_value", whole_seconds("trade_time").alias("timestamp")),
        "top_hourly_volume": top_hours_from_hourly(hourly, k),
    }


def partial_stats(trades: DataFrame, by: list[str]) -> DataFrame:
    """Per group: partial statistics that merge into the monthly and per-symbol views.

    Counts, sums, extremes (of time, price and value), and for price and value the sum of squared
    deviations (``m2``), which merge exactly across groups.  The input is aggregated once, with partial
    aggregation before the shuffle; everything after runs on this table,
    whose size is the number of groups.
    """
    return trades.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("trade_time").alias("t_min"),
        F.max("trade_time").alias("t_max"),
        F.count("price").alias("p_n"),
        F.sum("price").alias("p_sum"),
        F.min("price").alias("p_min"),
        F.max("price").alias("p_max"),
        (F.var_pop("price") * F.count("price")).alias("p_m2"),
        F.sum("quantity").alias("q_sum"),
        F.count("trade_value").alias("v_n"),
        F.sum("trade_value").alias("v_sum"),
        F.max("trade_value").alias("v_max"),
        (F.var_pop("trade_value") * F.count("trade_value")).alias("v_m2"),
    )


def _merged_m2(prefix: str, group: list[str]):
    """Sum of squared deviations of a group from per-part (count, sum, m2): sum(m2_i + n_i * (mean_i - mean)^2)."""
    n, s, m2 = F.col(f"{prefix}_n"), F.col(f"{prefix}_sum"), F.col(f"{prefix}_m2")
    w = Window.partitionBy(*group)
    mean = F.sum(s).over(w) / F.sum(n).over(w)
    part_mean = s / n
    return F.when(n > 0, F.coalesce(m2, F.lit(0.0)) + n * (part_mean - mean) * (part_mean - mean))


def monthly_from_hourly(hourly: DataFrame) -> DataFrame:
    """The columns of :func:`monthly_stats`, merged from :func:`hourly_rollup`."""
    return merge_months(hourly.withColumn("trade_month", utc_month(F.unix_micros("hour"))))


def merge_months(parts: DataFrame) -> DataFrame:
    """The columns of :func:`monthly_stats` from :func:`partial_stats` whose groups each lie in one month."""
    group = ["symbol", "trade_month"]
    h = parts.withColumn("_pd", _merged_m2("p", group)).withColumn("_vd", _merged_m2("v", group))

    def sample_var(dev: str, count: str):
        return F.when(F.sum(count) >= 2, F.sum(dev) / (F.sum(count) - 1))

    stats = h.groupBy(*group).agg(
        F.max("p_max").alias("high"),
        F.min("p_min").alias("low"),
        F.sum("q_sum").alias("volume"),
        F.try_divide(F.sum("v_sum"), F.sum("q_sum")).alias("vwap"),
        F.sum("n").alias("trades"),
        F.sum("v_sum").alias("total_value"),
        F.try_divide(F.sum("v_sum"), F.sum("v_n")).alias("mean_value"),
        F.max("v_max").alias("largest"),
        sample_var("_pd", "p_n").alias("price_variance"),
        sample_var("_vd", "v_n").alias("_value_variance"),
    )
    return stats.select(
        *group, "high", "low", "volume", "vwap", "trades", "total_value", "mean_value", "largest",
        F.sqrt("price_variance").alias("price_stddev"), "price_variance",
        F.sqrt("_value_variance").alias("value_stddev"),
    )


def summary_from_hourly(hourly: DataFrame) -> DataFrame:
    """The columns of :func:`symbol_summary`, merged from :func:`hourly_rollup`."""
    return hourly.groupBy("symbol").agg(
        F.sum("n").alias("total_trades"),
        F.try_divide(F.sum("p_sum"), F.sum("p_n")).alias("average_price"),
        F.min("p_min").alias("minimum_price"),
        F.max("p_max").alias("maximum_price"),
        F.sum("q_sum").alias("total_quantity"),
        F.sum("v_sum").alias("total_trade_value"),
    )


def top_hours_from_hourly(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The columns of :func:`top_hourly_volume` from :func:`hourly_rollup`."""
    h = hourly.groupBy("symbol", "hour").agg(F.sum("v_sum").alias("hourly_volume_usd"), F.sum("n").alias("hourly_trade_count"))
    order = [F.col("hourly_volume_usd").desc_nulls_last(), F.col("symbol").asc_nulls_last(), F.col("hour").asc_nulls_last()]
    top = h.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *h.columns)
