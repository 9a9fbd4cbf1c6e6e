"""Serving jobs: the four dashboard panels, their snapshot document and their hourly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.columns import stage, stage_small
from tapelake.operators import live as L
from tapelake.operators import panels as P
from tapelake.operators.baselines import batch_trends
from tapelake.plans.common import DEFAULT_AS_OF, epoch_seconds, job_dir, stream_dir, table
from tapelake.plans.history_jobs import baseline_refresh_job
from tapelake.plans.live_jobs import compact_log
from tapelake.schemas import FEED_MESSAGE_SCHEMA, SPEED_ITEM_COLUMNS
from tapelake.sources.sinks import write_parquet
from tapelake.sources.streams import read_table_stream
from tapelake.streaming.speed import start_speed_ingest

HISTORY_START = "2026-07-01 01:00"
HISTORY_END = "2026-07-04 00:00"


def watched_live_items(log: DataFrame, symbols: DataFrame, as_of: int) -> DataFrame:
    """Live items of the given symbols at ``as_of``.

    The semi join runs before the upsert, so unwatched symbols never reach its
    shuffle.  That shuffle is by symbol and millisecond even where the join had
    to deal rows out by symbol, so a hot symbol does not stay in one task.
    """
    watched = log.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return L.live_items(watched.repartition("symbol", "timestamp"), as_of)


def _inputs(spark: SparkSession, root: str):
    log = table(spark, root, "speed_log", SPEED_ITEM_COLUMNS)
    return log, table(spark, root, "watchlist"), table(spark, root, "baseline_defaults")


def liquidity_health_job(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, n: int = L.DEFAULT_RECENT) -> DataFrame:
    log, watchlist, baselines = _inputs(spark, root)
    means = L.recent_average_value(watched_live_items(log, watchlist, as_of), n)
    return P.liquidity_health(means, watchlist, baselines)


def vwap_deviation_job(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    log, watchlist, baselines = _inputs(spark, root)
    latest = L.latest_items(watched_live_items(log, watchlist, as_of))
    return P.vwap_deviation(latest, baselines)


def _pair_symbols(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("symbol_a").alias("symbol")).unionByName(pairs.select(F.col("symbol_b").alias("symbol")))


def contagion_scores_job(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Stress score per listed pair; legs are read from the live store for the pairs' symbols only."""
    log, _, baselines = _inputs(spark, root)
    pairs = table(spark, root, "watch_pairs")
    latest = L.latest_items(watched_live_items(log, _pair_symbols(pairs), as_of))
    return P.contagion(pairs, P.vwap_deviation(latest, baselines))


def contagion_all_pairs_job(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    log, watchlist, baselines = _inputs(spark, root)
    latest = L.latest_items(watched_live_items(log, watchlist, as_of))
    pairs = P.watchlist_pairs(watchlist)
    return P.contagion(pairs, P.vwap_deviation(latest, baselines), keep=["symbol_a", "symbol_b"])


def live_ticker_job(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    log, watchlist, _ = _inputs(spark, root)
    latest = L.latest_items(watched_live_items(log, watchlist, as_of))
    return P.live_ticker(latest, watchlist)


def panels(log: DataFrame, watchlist: DataFrame, pairs: DataFrame, baselines: DataFrame, as_of: int, n: int = L.DEFAULT_RECENT):
    """The four panels from one pass over the live store (recent items feed both means and latest)."""
    symbols = watchlist.select("symbol").unionByName(_pair_symbols(pairs))
    # At most n rows per watched symbol, read by three panels: computed once.
    recent = stage_small(L.recent_items(watched_live_items(log, symbols, as_of), n))
    means = recent.groupBy("symbol").agg((F.sum("volume_usd") / F.count(F.lit(1))).alias("mean_value"))
    latest = recent.filter(F.col("rank") == 1)
    health = P.liquidity_health(means, watchlist, baselines)
    stress = P.contagion(pairs, P.vwap_deviation(latest, baselines))
    ticker = P.live_ticker(latest, watchlist)
    trends = batch_trends(watchlist, baselines)
    return health, stress, ticker, trends


def dashboard_snapshot_job(spark: SparkSession, root: str, out_dir: str | None = None, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Compute the four panels and export them as one JSON document (``<out_dir>/snapshot``)."""
    out = out_dir or job_dir(spark, "dashboard_snapshot", root)
    log, watchlist, baselines = _inputs(spark, root)
    pairs = table(spark, root, "watch_pairs")
    doc = P.snapshot_document(*panels(log, watchlist, pairs, baselines, as_of)).select(
        F.timestamp_seconds(F.lit(as_of)).alias("as_of"), "snapshot"
    )
    write_parquet(doc.coalesce(1), f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


def live_dashboard_job(spark: SparkSession, root: str, out_dir: str | None = None, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """From live messages and trade history to the panels, in one run.

    Messages stream into the item log (rejects are kept with their reason),
    the log is compacted to the items live at ``as_of``, history becomes the
    baselines, and the panels compare the two.  All four are exported as one
    JSON document (``<out_dir>/snapshot``); the scored ones are returned.
    """
    out = out_dir or stream_dir(spark, "live_dashboard")
    messages = read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA)
    start_speed_ingest(messages, out).awaitTermination()
    stored = spark.read.parquet(f"{out}/speed_log").select(*SPEED_ITEM_COLUMNS)
    items = compact_log(spark, stored, f"{out}/compacted", as_of)
    baselines = baseline_refresh_job(spark, root, out)
    health, stress, ticker, trends = panels(items, table(spark, root, "watchlist"), table(spark, root, "watch_pairs"), baselines, as_of)
    write_parquet(P.snapshot_document(health, stress, ticker, trends).coalesce(1), f"{out}/snapshot")
    return scored_panels(health, stress)


def scored_panels(health: DataFrame, stress: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Liquidity health and contagion as rows of one table: ``panel, name, score, status, badge`` (after ``by``)."""

    def scored(panel: DataFrame, title: str, name: str, score: str) -> DataFrame:
        return panel.select(*(by or []), F.lit(title).alias("panel"), F.col(name).alias("name"), F.col(score).alias("score"), "status", "badge")

    return scored(health, "liquidity_health", "symbol", "ratio").unionByName(scored(stress, "contagion", "pair", "correlation"))


def liquidity_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """When each watched symbol's liquidity crises began and ended, and how deep they went."""
    return P.liquidity_incidents(liquidity_health_history_job(spark, root))


def at_hours(df: DataFrame, start: int, end: int, step: int = 3600) -> DataFrame:
    """Each row of a small dimension table repeated at every as-of point of the grid."""
    return df.withColumn("as_of", F.explode(F.sequence(F.lit(start), F.lit(end), F.lit(step)))).withColumn(
        "as_of", F.timestamp_seconds("as_of")
    )


def liquidity_health_history_job(
    spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END, n: int = L.DEFAULT_RECENT
) -> DataFrame:
    """Liquidity health of every watched symbol at each hour, as the store stood then."""
    log, watchlist, baselines = _inputs(spark, root)
    lo, hi = epoch_seconds(start), epoch_seconds(end)
    spans = stage(L.holder_spans(log.join(watchlist.select("symbol"), "symbol", "left_semi"), lo, hi, newest=n))
    newest = L.newest_per_point(L.expand_spans(spans), n)
    means = newest.groupBy("as_of", "symbol").agg((F.sum("volume_usd") / F.count(F.lit(1))).alias("mean_value"))
    return P.liquidity_health(means, at_hours(watchlist, lo, hi), baselines, by=["as_of"])


def contagion_history_job(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Stress score of every listed pair at each hour, as the store stood then."""
    log, _, baselines = _inputs(spark, root)
    pairs = table(spark, root, "watch_pairs")
    lo, hi = epoch_seconds(start), epoch_seconds(end)
    spans = stage(L.holder_spans(log.join(_pair_symbols(pairs).distinct(), "symbol", "left_semi"), lo, hi, newest=1))
    latest = L.newest_per_point(L.expand_spans(spans), 1)
    dev = P.vwap_deviation(latest, baselines, by=["as_of"])
    return P.contagion(at_hours(pairs, lo, hi), dev, by=["as_of"])
