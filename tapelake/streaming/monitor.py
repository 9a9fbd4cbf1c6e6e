"""Refreshing the dashboard panels on every micro-batch of live items."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.functions.columns import stage_small
from tapelake.operators import live as L
from tapelake.operators import panels as P
from tapelake.operators.baselines import batch_trends
from tapelake.operators.live import DEFAULT_RECENT, recent_items
from tapelake.plans.baseline_versions import baseline_versions, publish_baselines
from tapelake.plans.common import epoch_seconds, stream_dir, table
from tapelake.plans.history_jobs import baselines_for_month_job
from tapelake.plans.serving_jobs import HISTORY_END, HISTORY_START, at_hours, scored_panels
from tapelake.schemas import SPEED_ITEM_SCHEMA
from tapelake.sources.sinks import write_parquet
from tapelake.sources.streams import read_table_stream
from tapelake.sources.releases import Release
from tapelake.streaming.hourly import HourlyAnswers, start_hourly_answers
from tapelake.streaming.recent import RecentState


def panels_from_recent(recent: DataFrame, watchlist: DataFrame, pairs: DataFrame, baselines: DataFrame):
    """The four panels from a table of at most ``n`` newest live items per symbol."""
    ranked = recent_items(recent, DEFAULT_RECENT)
    means = ranked.groupBy("symbol").agg((F.sum("volume_usd") / F.count(F.lit(1))).alias("mean_value"))
    latest = ranked.filter(F.col("rank") == 1)
    return (
        P.liquidity_health(means, watchlist, baselines),
        P.contagion(pairs, P.vwap_deviation(latest, baselines)),
        P.live_ticker(latest, watchlist),
        batch_trends(watchlist, baselines),
    )


def start_monitor(
    items: DataFrame, watchlist: DataFrame, pairs: DataFrame, baselines: DataFrame | Callable[[], DataFrame], out_dir: str, available_now=True
) -> StreamingQuery:
    """Merge each micro-batch into the per-symbol state (with expiry) and write a snapshot per batch.

    ``baselines`` may be a function; it is asked at each batch, so panels follow a refresh.
    """

    def publish(state: DataFrame, batch_id: int, clock) -> None:
        in_force = baselines() if callable(baselines) else baselines
        doc = P.snapshot_document(*panels_from_recent(state, watchlist, pairs, in_force))
        as_of = F.lit(clock).cast("timestamp") if clock is not None else F.lit(None).cast("timestamp")
        write_parquet(
            doc.select(F.lit(batch_id).cast("bigint").alias("batch_id"), as_of.alias("as_of"), "snapshot"),
            f"{out_dir}/snapshots/batch_id={batch_id}",
        )

    handler = RecentState(f"{out_dir}/state", DEFAULT_RECENT, expire=True, on_state=publish)
    symbols = watchlist.select("symbol").unionByName(pairs.select(F.col("symbol_a").alias("symbol"))).unionByName(
        pairs.select(F.col("symbol_b").alias("symbol"))
    ).distinct()
    watched = items.join(symbols, "symbol", "left_semi")
    writer = watched.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monitor_stream_job(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream ``speed_log`` through the monitor and return one snapshot row per micro-batch."""
    out = out_dir or stream_dir(spark, "monitor_stream")
    stream = read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, max_files)
    q = start_monitor(
        stream, table(spark, root, "watchlist"), table(spark, root, "watch_pairs"), table(spark, root, "baseline_defaults"), out
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/snapshots").select("batch_id", "as_of", "snapshot")


def panels_in_force(watchlist: DataFrame, pairs: DataFrame, versions: Callable[[], list[Release]]):
    """An answer for :class:`HourlyAnswers`: health and contagion per hour, with the baselines in force at that hour."""
    symbols = watchlist.select("symbol").unionByName(pairs.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))).distinct()

    def answer(writes: DataFrame, first: int, last: int) -> DataFrame:
        spark = writes.sparkSession
        spans = stage_small(L.holder_spans(writes.join(symbols, "symbol", "left_semi"), first, last, newest=DEFAULT_RECENT))
        newest = stage_small(L.newest_per_point(L.expand_spans(spans), DEFAULT_RECENT))
        means = newest.groupBy("as_of", "symbol").agg((F.sum("volume_usd") / F.count(F.lit(1))).alias("mean_value"))
        latest = newest.filter(F.col("rank") == 1)
        found, known = None, versions()
        for version, after in zip(known, [*known[1:], None]):
            # Hours from this version's beginning to the next one's.
            lo = max(first, first + -(-(version.facts["since"] - first) // 3600) * 3600)
            hi = last if after is None else min(last, first + (after.facts["since"] - 1 - first) // 3600 * 3600)
            if lo > hi:
                continue
            here = F.unix_seconds("as_of").between(lo, hi)
            baselines = version.read(spark, "baselines")
            health = P.liquidity_health(means.filter(here), at_hours(watchlist, lo, hi), baselines, by=["as_of"])
            stress = P.contagion(at_hours(pairs, lo, hi), P.vwap_deviation(latest.filter(here), baselines, by=["as_of"]), by=["as_of"])
            panels = scored_panels(health, stress, by=["as_of"]).withColumn("baseline_month", F.lit(version.facts.get("month")).cast("string"))
            found = panels if found is None else found.unionByName(panels)
        return found

    return answer


def monitor_refresh_stream_job(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None, start: str = HISTORY_START, end: str = HISTORY_END,
    refreshes: tuple[tuple[str, str], ...] = (("1970-01-01 00:00", "2026-05"), ("2026-07-02 12:00", "2026-06")),
) -> DataFrame:
    """Hourly health and contagion panels from a stream that runs on while new baselines are published.

    ``refreshes`` lists moments and the month of history whose baselines come
    into force then.  Each is computed and published once the stream gets there.
    """
    out = out_dir or stream_dir(spark, "monitor_refresh")
    store = f"{out}/baselines"

    def refresh(clock: int) -> dict[str, int]:
        published = {v.name: v.facts["since"] for v in baseline_versions(spark, store)}
        for moment, month in refreshes:
            since = epoch_seconds(moment)
            if since <= clock and since not in published.values():
                published[publish_baselines(spark, store, baselines_for_month_job(spark, root, month), since, month=month).name] = since
        return published

    answer = panels_in_force(table(spark, root, "watchlist"), table(spark, root, "watch_pairs"), lambda: baseline_versions(spark, store))
    handler = HourlyAnswers(spark, out, epoch_seconds(start), epoch_seconds(end), answer, versions=refresh)
    start_hourly_answers(read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, max_files), handler).awaitTermination()
    handler.answer_until(handler.end)
    return handler.answers()
