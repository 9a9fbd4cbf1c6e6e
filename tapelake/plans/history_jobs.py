"""Batch jobs over historical trades (``trade_tape``)."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators import baselines as B
from tapelake.operators import candles as C
from tapelake.operators import history as H
from tapelake.operators import quality as Q
from tapelake.operators import risk as R
from tapelake.plans.baseline_versions import publish_baselines
from tapelake.plans.common import epoch_seconds, job_dir, month_bounds_micros, table, trades
from tapelake.functions.columns import month_from_file, stage_small, symbol_from_file, utc_month
from tapelake.schemas import TRADE_COLUMNS
from tapelake.session import fresh_dir
from tapelake.sources.releases import Release, find_release, new_folder, publish
from tapelake.sources.sinks import rows_table, write_parquet, write_views
from tapelake.sources.trade_files import read_trade_csv, read_trade_tape, tag_symbol, trade_rows


def read_trade_tape_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade file rows with their symbol, unchanged and unfiltered."""
    return trade_rows(read_trade_tape(spark, root))


def enrich_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return trades(spark, root).select(*H.ENRICHED_COLUMNS)


def trade_count_job(spark: SparkSession, root: str) -> DataFrame:
    return H.trade_count(table(spark, root, "trade_tape", ["file_name"]))


def symbol_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return H.symbol_summary(trades(spark, root))


def monthly_vwap_job(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_vwap(trades(spark, root))


def monthly_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_volatility(trades(spark, root))


def monthly_liquidity_job(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_liquidity(trades(spark, root))


def monthly_ohlcv_job(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_ohlcv(trades(spark, root))


def monthly_market_report_job(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_market_report(trades(spark, root))


def hourly_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return H.hourly_volume(trades(spark, root))


def top_hourly_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return H.top_hourly_volume(trades(spark, root), 10)


def top_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return H.top_trades(trades(spark, root), 10)


def watchlist_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return H.watchlist_trades(trades(spark, root), table(spark, root, "watchlist"))


def validate_trade_tape_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_trade_files(read_trade_tape(spark, root))


def duplicate_trades_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_trades(read_trade_tape(spark, root))


def trade_tape_quarantine_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write usable trades and quarantined rows in one pass; return the quarantined rows.

    Output: ``<out_dir>/lane=clean`` and ``<out_dir>/lane=quarantine``.  Clean
    plus quarantined rows equal the input.
    """
    out = out_dir or job_dir(spark, "trade_tape_quarantine", root)
    tagged = Q.split_quarantine(read_trade_tape(spark, root)).withColumn(
        "lane", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_parquet(tagged, out, ["lane"])
    return (
        spark.read.parquet(out)
        .filter(F.col("lane") == "quarantine")
        .select("file_name", *TRADE_COLUMNS, "reason")
    )


def write_view_parts(spark: SparkSession, trades: DataFrame, out_dir: str, by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Reduce enriched trades to the two small tables that all views are merged from, in two passes.

    The first pass writes the hourly statistics to ``<out_dir>/_hourly``, the
    second the standout trades to ``<out_dir>/_standouts``.
    """
    write_parquet(H.hourly_rollup(trades, by), f"{out_dir}/_hourly")
    hourly = spark.read.parquet(f"{out_dir}/_hourly")
    write_parquet(H.standout_trades(trades, hourly, 10, by), f"{out_dir}/_standouts")
    return hourly, spark.read.parquet(f"{out_dir}/_standouts")


VIEWS = ["summary", "vwap", "volatility", "liquidity_metrics", "monthly_ohlcv", "top_trades", "top_hourly_volume"]


def run_batch_views(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Enrich trade rows, write the seven views partitioned by symbol and count what was written."""
    hourly, standouts = write_view_parts(spark, H.enrich_trades(rows), out_dir)
    return rows_table(spark, write_views(H.views_from_parts(hourly, standouts), out_dir), VIEWS)


def publish_views(spark: SparkSession, hourly: DataFrame, standouts: DataFrame, store: str, name: str, facts: dict | None = None) -> Release:
    """Write all seven views to a new folder, then show them to readers together as release ``name``."""
    folder = new_folder(store)
    counts = write_views(H.views_from_parts(hourly, standouts), folder)
    release = Release(name, {view: f"{folder}/{view}" for view in VIEWS}, {"rows": counts, **(facts or {})})
    return publish(spark, store, release)


def release_monthly_views(spark: SparkSession, rows: DataFrame, store: str) -> list[Release]:
    """Publish the seven views once per month of trade files, each release over all files up to that month.

    The month is the one in a file's name; rows of files without one are left
    out.  The trades are reduced once, per month of files; each release merges
    the parts up to its month.  Earlier releases stay readable.  A run that is
    cut short leaves readers on what was published before, and the next run
    completes it.
    """
    dated = rows.withColumn("file_month", month_from_file("file_name")).filter(F.col("file_month") != "")
    trades = H.enrich_trades(dated, keep=("file_month",))
    hourly, standouts = write_view_parts(spark, trades, new_folder(store), ("file_month",))
    releases, covered = [], 0
    for month, n in hourly.groupBy("file_month").agg(F.sum("n")).orderBy("file_month").collect():
        covered += n
        upto = F.col("file_month") <= month
        releases.append(publish_views(spark, hourly.filter(upto), standouts.filter(upto), store, month, {"source_trades": covered}))
    return releases


def view_release_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly releases of the seven views: rows of each view and the trades each release covers."""
    releases = release_monthly_views(spark, read_trade_tape(spark, root), out_dir or fresh_dir(spark, "tapelake", "view_releases"))
    found = [(r.name, view, int(r.facts["rows"][view]), int(r.facts["source_trades"])) for r in releases for view in VIEWS]
    return spark.createDataFrame(found, "release string, view string, rows bigint, source_trades bigint")


def batch_views_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole batch job over the ``trade_tape`` table; returns rows written per view."""
    out = out_dir or job_dir(spark, "batch_views", root)
    return run_batch_views(spark, read_trade_tape(spark, root), out)


def batch_views_from_csv(spark: SparkSession, paths: str | list[str], out_dir: str) -> DataFrame:
    """The same batch job straight from headerless trade CSV files."""
    return run_batch_views(spark, read_trade_csv(spark, paths), out_dir)


def baseline_refresh_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Baselines from each symbol's latest month, gaps filled from ``baseline_defaults``; published for serving.

    Each refresh is a version of its own, so readers of the one before go on.
    """
    out = out_dir or job_dir(spark, "baseline_refresh", root)
    monthly = H.monthly_stats(trades(spark, root))
    result = B.latest_month_baselines(monthly, table(spark, root, "baseline_defaults"))
    return publish_baselines(spark, f"{out}/baselines", result, since=int(time.time())).read(spark, "baselines")


def baselines_for_month_job(spark: SparkSession, root: str, month: str = "2026-05") -> DataFrame:
    """Baselines for one month.  The month becomes a range on ``trade_time`` so the scan skips other data."""
    lo, hi = month_bounds_micros(month)
    rows = read_trade_tape(spark, root).filter((F.col("trade_time") >= lo) & (F.col("trade_time") < hi))
    monthly = H.monthly_stats(H.enrich_trades(rows))
    symbols = (
        table(spark, root, "trade_tape", ["file_name"]).distinct().select(symbol_from_file("file_name").alias("symbol"))
    )
    return B.month_baselines(monthly, table(spark, root, "baseline_defaults"), month, symbols)


#: The one release of a store of monthly views; each update takes its place.
CURRENT = "current"


def read_monthly_views(spark: SparkSession, store: str, months: list[str] | None = None) -> DataFrame:
    """The stored monthly views, by default of all months."""
    tables = find_release(spark, store, CURRENT).tables
    return spark.read.parquet(*[path for month, path in tables.items() if months is None or month in months])


def update_monthly_views(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Bring the monthly views under ``store`` up to date with trade files and report the months they touch.

    The store keeps mergeable statistics per file, symbol and month, and the
    views merged from them, a folder per month.  Only files it does not hold
    yet are aggregated, so loading a file again changes nothing; a corrected
    file needs a new name.  Only months with new trades are written.  Loads and
    views count from the moment a release names them, both at once, so after a
    run that was cut short the store is as before and the next run does it all.
    Returns the report rows with ``added_trades``, the trades from these files.
    """
    files = rows.select("file_name").distinct().withColumnRenamed("file_name", "_file")
    before = find_release(spark, store, CURRENT) or Release(CURRENT, {}, {"loads": []})
    loads = before.facts["loads"]
    fresh = rows
    if loads:
        known = spark.read.parquet(*loads).select(F.col("file_name").alias("_known")).distinct()
        fresh = rows.join(known, F.col("file_name").eqNullSafe(F.col("_known")), "left_anti")
    timed = H.enrich_trades(fresh, keep=("file_name",)).filter(F.col("trade_time").isNotNull())
    key, folder = ["file_name", "symbol", "trade_month"], new_folder(store)
    write_parquet(H.with_ends(H.partial_stats(timed, key), H.first_and_last(timed, key), key), f"{folder}/load")

    loads = [*loads, f"{folder}/load"]
    parts = spark.read.parquet(*loads)
    changed = [r[0] for r in spark.read.parquet(loads[-1]).select("trade_month").distinct().collect()]
    if changed:
        own = parts.filter(F.col("trade_month").isin(changed))
        merged = own.groupBy("symbol", "trade_month").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        views = H.with_open_close(H.merge_months(own), merged).select(*H.MARKET_REPORT_COLUMNS, F.col("trade_month").alias("month"))
        write_parquet(views.repartition("month"), f"{folder}/views", ["month"])
    tables = before.tables | {month: f"{folder}/views/month={month}" for month in changed}
    publish(spark, store, Release(CURRENT, tables, {"loads": loads}))

    given = parts.join(files, F.col("file_name").eqNullSafe(F.col("_file")), "left_semi")
    added = stage_small(given.groupBy("symbol", "trade_month").agg(F.sum("n").alias("added_trades")))
    months = [r[0] for r in added.select("trade_month").distinct().collect()]
    report = read_monthly_views(spark, store, months or None)
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("trade_month") == F.col("_month"))
    added = added.select(F.col("symbol").alias("_symbol"), F.col("trade_month").alias("_month"), "added_trades")
    return report.join(added, same).select("symbol", "trade_month", "added_trades", *H.MARKET_REPORT_COLUMNS[2:])


def monthly_update_job(spark: SparkSession, root: str, out_dir: str | None = None, arrived: str = "trades-2026-06") -> DataFrame:
    """Add the files whose name contains ``arrived`` to the stored monthly views and report the months they changed.

    A store that does not exist yet is first built from all other files.
    """
    store = out_dir or fresh_dir(spark, "tapelake", "monthly_views")
    tape = read_trade_tape(spark, root)
    new = F.coalesce(F.col("file_name").contains(arrived), F.lit(False))
    if find_release(spark, store, CURRENT) is None:
        update_monthly_views(spark, tape.filter(~new), store)
    return update_monthly_views(spark, tape.filter(new), store)


def return_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """How the daily returns of each watched pair moved together over the whole history."""
    pairs = table(spark, root, "watch_pairs")
    symbols = pairs.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol")).distinct()
    watched = tag_symbol(read_trade_tape(spark, root)).join(symbols, "symbol", "left_semi")
    return H.return_correlation(H.daily_returns(H.daily_closes(watched)), pairs)


def write_by_symbol(df: DataFrame, out_dir: str, part: str, value) -> DataFrame:
    """Write rows in folders by ``part``, which holds ``value``, and symbol, and read them back without the folder columns.

    The rows are clustered by folder first; Spark splits a folder with many rows over several tasks.
    """
    placed = df.withColumn(part, value).withColumn("of_symbol", F.col("symbol"))
    write_parquet(placed.hint("rebalance", part, "of_symbol"), out_dir, [part, "of_symbol"])
    return df.sparkSession.read.schema(df.schema).parquet(out_dir).select(*df.columns)


def clean_history_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One agreed row per historical trade under ``<out_dir>/trades``; rows kept apart, with a reason, under ``<out_dir>/quarantine``."""
    out = out_dir or fresh_dir(spark, "tapelake", "clean_history")
    clean, apart = Q.agreed_trades(read_trade_tape(spark, root))
    write_parquet(apart, f"{out}/quarantine")
    return write_by_symbol(clean, f"{out}/trades", "month", utc_month("trade_time"))


def candle_history_job(spark: SparkSession, root: str, out_dir: str | None = None, live_from: str = "2026-07-01 00:00") -> DataFrame:
    """Price bars over history and the live market in one series, written by interval and symbol."""
    out = out_dir or fresh_dir(spark, "tapelake", "candles")
    market = C.joined_market(tag_symbol(read_trade_tape(spark, root)), table(spark, root, "speed_log"), epoch_seconds(live_from) * 1_000_000)
    return write_by_symbol(C.price_bars(market), out, "interval", F.col("bar"))


def price_drawdowns_job(spark: SparkSession, root: str) -> DataFrame:
    """Deepest fall of each symbol's price over the whole history."""
    return R.price_drawdowns(tag_symbol(read_trade_tape(spark, root)))


def shock_contagion_job(spark: SparkSession, root: str, start: str = "2026-04-01 00:00", end: str = "2026-07-01 00:00") -> DataFrame:
    """How often a price shock in one watched symbol is followed by one in another within the next hour."""
    symbols = table(spark, root, "watchlist").select("symbol").distinct()
    watched = tag_symbol(read_trade_tape(spark, root)).join(symbols, "symbol", "left_semi")
    return R.shock_contagion(R.hourly_returns(watched, epoch_seconds(start) // 3600, epoch_seconds(end) // 3600), symbols)


def batch_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return B.batch_trends(table(spark, root, "watchlist"), table(spark, root, "baseline_defaults"))
