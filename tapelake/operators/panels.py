"""Serving panels: live trades compared with historical baselines.

* liquidity health: recent mean trade value against the baseline average;
* VWAP deviation and pair stress (a clamped linear score of both legs'
  distance from VWAP; despite its column name it is not a correlation);
* live ticker: newest trade per watched symbol;
* one JSON snapshot document holding the four panels.

Inputs are per-symbol tables (recent means, latest items, baselines) joined
to the watchlist, so the joins run on tables sized by the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.columns import clamp, iso_utc_text, round_half_up
from tapelake.schemas import BASELINE_FIELDS

DEFAULT_AVERAGE_TRADE_VALUE = 50.0

# Liquidity bands on the rounded ratio: (lower bound, status, badge).
LIQUIDITY_BANDS = [(0.8, "Healthy", "green"), (0.5, "Warning", "yellow")]
LIQUIDITY_LOW = ("Liquidity Crisis", "red")
# Pair stress bands on the rounded score.
STRESS_BANDS = [(0.8, "High", "red"), (0.5, "Medium", "yellow")]
STRESS_LOW = ("Low", "green")
NO_DATA = ("No Data", "gray")

STRESS_BASE = 0.35
STRESS_WEIGHT = 15.0
STRESS_FLOOR = 0.15
STRESS_CAP = 0.99
STRESS_MISSING_LEG = 0.50


def _band(value: Column, bands, low, which: int) -> Column:
    out = None
    for bound, status, badge in bands:
        pick = status if which == 0 else badge
        out = F.when(value >= bound, F.lit(pick)) if out is None else out.when(value >= bound, F.lit(pick))
    return out.otherwise(F.lit(low[which]))


def classify_liquidity(df: DataFrame) -> DataFrame:
    """From ``mean_value`` (NULL: no live items) and ``baseline_value`` (NULL: no baseline row).

    Adds ratio, status, badge and historical_baseline.  A missing baseline is
    50.0; a zero baseline gives a NULL ratio and 'No Data'.
    """
    has_items = F.col("mean_value").isNotNull()
    baseline = F.coalesce(F.col("baseline_value"), F.lit(DEFAULT_AVERAGE_TRADE_VALUE))
    raw = F.try_divide(F.col("mean_value"), baseline)
    ratio = round_half_up(clamp(raw, 0.1, 1.0), 2)
    usable = has_items & (baseline != 0)
    return df.select(
        "*",
        F.when(~has_items, F.lit(0.0)).when(usable, ratio).alias("ratio"),
        F.when(~usable, F.lit(NO_DATA[0])).otherwise(_band(ratio, LIQUIDITY_BANDS, LIQUIDITY_LOW, 0)).alias("status"),
        F.when(~usable, F.lit(NO_DATA[1])).otherwise(_band(ratio, LIQUIDITY_BANDS, LIQUIDITY_LOW, 1)).alias("badge"),
        F.when(usable, baseline).otherwise(F.lit(0.0)).alias("historical_baseline"),
    )


def liquidity_health(recent_means: DataFrame, watchlist: DataFrame, baselines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per watched symbol (and per extra key in ``by``, e.g. ``as_of``).

    ``recent_means`` has ``symbol, mean_value`` (plus ``by``).  With ``by``, the
    watchlist must already carry those columns (one row per key and symbol).
    """
    by = by or []
    b = baselines.select("symbol", F.col("average_trade_value").alias("baseline_value"))
    joined = (
        watchlist.select(*by, "symbol")
        .join(recent_means.select(*by, "symbol", "mean_value"), [*by, "symbol"], "left")
        .join(b, "symbol", "left")
    )
    return classify_liquidity(joined).select(*by, "symbol", "ratio", "status", "badge", "historical_baseline")


def liquidity_incidents(history: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """Each unbroken run of 'Liquidity Crisis' points of a symbol: start, end, length and lowest ratio.

    ``history`` is :func:`liquidity_health` on a grid of ``as_of`` moments
    ``step_seconds`` apart.  Within a run the grid number and the row number
    rise together, so their difference names the run.
    """
    w = Window.partitionBy("symbol").orderBy("as_of")
    point = F.floor(F.unix_seconds("as_of") / F.lit(step_seconds))
    crisis = history.filter(F.col("status") == LIQUIDITY_LOW[0]).withColumn("_run", point - F.row_number().over(w))
    return crisis.groupBy("symbol", "_run").agg(
        F.min("as_of").alias("started_at"),
        F.max("as_of").alias("ended_at"),
        F.count(F.lit(1)).alias("hours"),
        F.min("ratio").alias("lowest_ratio"),
    ).drop("_run")


def vwap_deviation(latest: DataFrame, baselines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per symbol with a live item: latest price, baseline VWAP (the price when missing), |price - vwap| / vwap."""
    by = by or []
    b = baselines.select("symbol", F.col("vwap").alias("_bvwap"))
    j = latest.select(*by, "symbol", "price").join(b, "symbol", "left")
    vwap = F.coalesce(F.col("_bvwap"), F.col("price"))
    return j.select(
        *by,
        "symbol",
        "price",
        vwap.alias("vwap"),
        F.try_divide(F.abs(F.col("price") - vwap), vwap).alias("deviation"),
    )


def stress_score(dev_a: Column, dev_b: Column, present: Column) -> Column:
    raw = F.lit(STRESS_BASE) + F.lit(STRESS_WEIGHT) * (dev_a + dev_b)
    return F.when(~present, F.lit(STRESS_MISSING_LEG)).otherwise(round_half_up(clamp(raw, STRESS_FLOOR, STRESS_CAP), 2))


def contagion(pairs: DataFrame, deviations: DataFrame, by: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Stress score per pair from both legs' VWAP deviation.

    ``pairs`` has ``pair, symbol_a, symbol_b`` (plus ``by``); ``deviations`` has
    ``symbol, deviation`` (plus ``by``).  A leg without live items gives 0.50.
    """
    by = by or []
    keep = keep or []
    dev = deviations.select(*by, "symbol", "deviation", F.lit(True).alias("_live"))
    a = dev.select(*by, F.col("symbol").alias("symbol_a"), F.col("deviation").alias("_dev_a"), F.col("_live").alias("_live_a"))
    b = dev.select(*by, F.col("symbol").alias("symbol_b"), F.col("deviation").alias("_dev_b"), F.col("_live").alias("_live_b"))
    j = pairs.join(a, [*by, "symbol_a"], "left").join(b, [*by, "symbol_b"], "left")
    present = F.col("_live_a").isNotNull() & F.col("_live_b").isNotNull()
    score = stress_score(F.col("_dev_a"), F.col("_dev_b"), present)
    j = j.withColumn("correlation", score)
    known = F.col("correlation").isNotNull()
    return j.select(
        *by,
        "pair",
        *keep,
        "correlation",
        F.when(known, _band(F.col("correlation"), STRESS_BANDS, STRESS_LOW, 0)).otherwise(F.lit(NO_DATA[0])).alias("status"),
        F.when(known, _band(F.col("correlation"), STRESS_BANDS, STRESS_LOW, 1)).otherwise(F.lit(NO_DATA[1])).alias("badge"),
    )


def watchlist_pairs(watchlist: DataFrame) -> DataFrame:
    """Every unordered pair of distinct watched symbols, the smaller position (then symbol) first.

    The output is quadratic in the watchlist by definition; the watchlist is a
    small dimension table, and large ones should list their pairs instead.
    """
    a = watchlist.select(
        F.col("symbol").alias("symbol_a"), F.col("label").alias("label_a"), F.col("position").alias("pos_a")
    )
    b = watchlist.select(
        F.col("symbol").alias("symbol_b"), F.col("label").alias("label_b"), F.col("position").alias("pos_b")
    )
    return a.join(b, F.struct("pos_a", "symbol_a") < F.struct(F.col("pos_b").alias("pos_a"), F.col("symbol_b").alias("symbol_a"))).select(
        F.concat_ws(" <-> ", "label_a", "label_b").alias("pair"), "symbol_a", "symbol_b"
    )


def live_ticker(latest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Newest trade per watched symbol; zeros and 'N/A' for symbols without live items."""
    j = watchlist.select("symbol", "position").join(
        latest.select("symbol", "price", "quantity", "volume_usd", "updated_at", F.col("timestamp").alias("_ms")),
        "symbol",
        "left",
    )
    has = F.col("_ms").isNotNull()
    stamp = F.coalesce(iso_utc_text("updated_at"), F.col("_ms").cast("string"))
    return j.select(
        "symbol",
        "position",
        F.when(has, F.col("price")).otherwise(F.lit(0.0)).alias("price"),
        F.when(has, F.col("quantity")).otherwise(F.lit(0.0)).alias("quantity"),
        F.when(has, round_half_up("volume_usd", 2)).otherwise(F.lit(0.0)).alias("volume_usd"),
        F.when(has, stamp).otherwise(F.lit("N/A")).alias("timestamp"),
    )


def snapshot_document(
    health: DataFrame, stress: DataFrame, ticker: DataFrame, trends: DataFrame, by: list[str] | None = None
) -> DataFrame:
    """Pack the four panels into one JSON document per key in ``by`` (one row without it).

    Each panel holds one row per watched symbol or pair, so the collected
    lists are bounded by the watchlist, not by the trade data.
    """
    # Without a key, a constant one keeps the four single-row panels joinable.
    single = not by
    if single:
        health, stress, ticker, trends = (d.withColumn("_doc", F.lit(0)) for d in (health, stress, ticker, trends))
    by = by or ["_doc"]

    def keyed(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
        return df.groupBy(*by).agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", F.struct(*fields)))).alias(name)
        )

    def listed(df: DataFrame, name: str, order: str, fields: list[str]) -> DataFrame:
        return df.groupBy(*by).agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("_v")))),
                lambda x: x["_v"],
            ).alias(name)
        )

    parts = [
        keyed(health, "liquidity_health", ["ratio", "status", "badge", "historical_baseline"]),
        listed(stress, "contagion", "pair", ["pair", "correlation", "status", "badge"]),
        listed(ticker, "live_ticker", "position", ["symbol", "price", "quantity", "volume_usd", "timestamp"]),
        keyed(trends, "batch_trends", BASELINE_FIELDS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, by, "full_outer")
    return out.select(
        *([] if single else by),
        F.to_json(F.struct("liquidity_health", "contagion", "live_ticker", "batch_trends")).alias("snapshot"),
    )
