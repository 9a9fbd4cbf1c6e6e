"""Serving baselines: per-symbol reference values taken from monthly history.

The panels compare live trades with a symbol's VWAP, average trade value,
monthly base volume, high and low.  History supplies them; a defaults table
fills symbols or fields that history lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.schemas import BASELINE_FIELDS


def baseline_values(monthly: DataFrame) -> DataFrame:
    """Map monthly statistics to the five baseline fields per (symbol, trade_month)."""
    return monthly.select(
        "symbol",
        "trade_month",
        "vwap",
        F.col("mean_value").alias("average_trade_value"),
        F.col("volume").alias("monthly_volume"),
        "high",
        "low",
    )


def _fill_from_defaults(symbols: DataFrame, history: DataFrame, defaults: DataFrame, extra: list[str]) -> DataFrame:
    """One row per symbol in ``symbols`` or ``defaults``; history values first, then defaults."""
    d = defaults.select("symbol", *[F.col(f).alias(f"d_{f}") for f in BASELINE_FIELDS])
    keys = symbols.select("symbol").unionByName(defaults.select("symbol")).distinct()
    joined = keys.join(history, "symbol", "left").join(d, "symbol", "left")
    return joined.select(
        "symbol", *extra, *[F.coalesce(F.col(f), F.col(f"d_{f}")).alias(f) for f in BASELINE_FIELDS]
    )


def latest_month_baselines(monthly: DataFrame, defaults: DataFrame) -> DataFrame:
    """Baselines from each symbol's latest non-NULL month, gaps filled from ``defaults``.

    ``monthly`` is already one row per (symbol, month), so the ranking and the
    join run on a table whose size is symbols x months.  It is read once:
    months rank with NULL last, which keeps every symbol in the result.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("trade_month").desc_nulls_last())
    latest = baseline_values(monthly).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    known = F.col("trade_month").isNotNull()
    d = defaults.select("symbol", *[F.col(f).alias(f"d_{f}") for f in BASELINE_FIELDS])
    return latest.join(d, "symbol", "full").select(
        "symbol",
        F.col("trade_month").alias("baseline_month"),
        *[F.coalesce(F.when(known, F.col(f)), F.col(f"d_{f}")).alias(f) for f in BASELINE_FIELDS],
    )


def month_baselines(monthly: DataFrame, defaults: DataFrame, month: str, symbols: DataFrame) -> DataFrame:
    """Baselines for one month; symbols that did not trade in it take their defaults.

    ``symbols`` lists every symbol of the history (``monthly`` may hold only the
    chosen month).
    """
    values = (
        baseline_values(monthly)
        .filter(F.col("trade_month") == F.lit(month))
        .drop("trade_month")
        .withColumn("has_history", F.lit(True))
    )
    out = _fill_from_defaults(symbols, values, defaults, ["has_history"])
    return out.withColumn("has_history", F.coalesce(F.col("has_history"), F.lit(False)))


def batch_trends(watchlist: DataFrame, baselines: DataFrame) -> DataFrame:
    """The five baseline values per watched symbol, 0.0 where no baseline exists."""
    b = baselines.select("symbol", *BASELINE_FIELDS)
    return watchlist.select("symbol", "position").join(b, "symbol", "left").select(
        "symbol", "position", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in BASELINE_FIELDS]
    )
