"""Answers for every full hour from the live store, kept right while writes stream in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.functions.columns import stage
from tapelake.operators import live as L
from tapelake.plans.common import epoch_seconds, stream_dir
from tapelake.plans.serving_jobs import HISTORY_END, HISTORY_START, at_hours
from tapelake.schemas import SPEED_ITEM_COLUMNS, SPEED_ITEM_SCHEMA
from tapelake.sources.releases import Release, find_release, new_folder, publish
from tapelake.sources.sinks import write_parquet
from tapelake.sources.streams import list_names, read_table_stream
from tapelake.streaming.item_store import ItemStore

_HOUR, _RELEASE = 3600, "answers"


class HourlyAnswers:
    """``foreachBatch`` handler that stores item writes and answers for each full hour they complete or change.

    ``answer(writes, first, last)`` computes rows with ``as_of`` for the hours
    from ``first`` to ``last`` (epoch seconds).  Hours up to the latest write
    time seen are answered; a write that comes late by up to ``correct_hours``
    has the hours since its write time answered again, so the outcome does not
    depend on where batches end.  The store keeps only writes that were held at
    an hour still open to such correction.  Answers and the hour reached are
    published together, after which a restarted stream goes on from there.

    ``versions(clock)`` may name versions of other input with the moment from
    which each counts; hours that a new version covers are answered again.
    """

    def __init__(self, spark: SparkSession, out_dir: str, start: int, end: int, answer: Callable[[DataFrame, int, int], DataFrame], correct_hours: int = 72, versions: Callable[[int], dict[str, int]] | None = None):
        self.spark, self.out_dir, self.start, self.end = spark, out_dir, start, end
        self.answer, self.correct, self.versions = answer, correct_hours * _HOUR, versions
        self.store = ItemStore(spark, f"{out_dir}/items", reduce=self._still_needed)

    def state(self) -> Release:
        return find_release(self.spark, self.out_dir, _RELEASE) or Release(_RELEASE, {}, {"answered": self.start - _HOUR, "versions": []})

    def _open_from(self) -> int:
        """The first hour that a late write may still change."""
        return max(self.start, self.state().facts["answered"] - self.correct)

    def _still_needed(self, writes: DataFrame) -> DataFrame:
        return L.holder_spans(writes, self._open_from(), self.end)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.out_dir}/log/batch_id={batch_id}"
        write_parquet(batch.select(*SPEED_ITEM_COLUMNS), path)
        first, last = self.spark.read.parquet(path).agg(F.min(F.unix_seconds("updated_at")), F.max(F.unix_seconds("updated_at"))).first()
        self.store.add(path, batch_id, expired_at=self._open_from(), clock=last, own=True)
        clock = self.store.state().facts["clock"]
        if clock is not None:
            self.answer_until(clock, changed=first)

    def answer_until(self, clock: int, changed: int | None = None) -> None:
        """Answer all hours up to ``clock`` that are new, or lie at or after the moment ``changed``."""
        state = self.state()
        known = self.versions(clock) if self.versions else {}
        moments = [since for name, since in known.items() if name not in state.facts["versions"]]
        moments += [] if changed is None else [changed]
        first = min([state.facts["answered"] + _HOUR, *(self.start + -(-(m - self.start) // _HOUR) * _HOUR for m in moments)])
        first = max(first, self._open_from())
        last = min(self.end, self.start + (clock - self.start) // _HOUR * _HOUR)
        if first > last:
            return
        folder = new_folder(self.out_dir)
        answers = self.answer(self.store.writes(), first, last)
        write_parquet(answers.withColumn("hour", F.unix_seconds("as_of")).repartition("hour"), folder, ["hour"])
        kept = {h: p for h, p in state.tables.items() if not first <= int(h) <= last}
        made = {n.split("=")[1]: f"{folder}/{n}" for n in list_names(self.spark, folder) if n.startswith("hour=")}
        publish(self.spark, self.out_dir, Release(_RELEASE, kept | made, {"answered": max(last, state.facts["answered"]), "versions": sorted(known)}))

    def answers(self) -> DataFrame | None:
        """All answers published so far."""
        paths = list(self.state().tables.values())
        return self.spark.read.parquet(*paths) if paths else None


def start_hourly_answers(items: DataFrame, handler: HourlyAnswers, available_now: bool = True) -> StreamingQuery:
    writer = items.writeStream.foreachBatch(handler).option("checkpointLocation", f"{handler.out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def store_reads(writes: DataFrame, first: int, last: int, n: int = L.DEFAULT_RECENT) -> DataFrame:
    """Per hour and symbol with live items: how many, the newest event time, and count and mean value of the newest ``n``.

    An item is held over a span of hours, so items are counted by where spans
    begin and end; only those that can be among the newest are repeated per hour.
    """
    spans = L.holder_spans(writes, first, last)
    ends = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("n")), F.struct((F.col("_to") + _HOUR).alias("at"), F.lit(-1).alias("n"))))
    changes = stage(spans.select("symbol", ends.alias("e")).groupBy("symbol", F.timestamp_seconds("e.at").alias("as_of")).agg(F.sum("e.n").alias("n")))
    hours = at_hours(changes.select("symbol").distinct(), first, last).join(changes, ["symbol", "as_of"], "left")
    upto = Window.partitionBy("symbol").orderBy("as_of")
    held = hours.select("symbol", "as_of", F.sum("n").over(upto).alias("live_items")).filter(F.col("live_items") > 0)
    newest = L.newest_per_point(L.expand_spans(stage(L.holder_spans(writes, first, last, newest=n))), n)
    recent = newest.groupBy("as_of", "symbol").agg(
        F.max("timestamp").alias("newest_timestamp"), F.count(F.lit(1)).alias("recent_items"),
        (F.sum("volume_usd") / F.count(F.lit(1))).alias("recent_average_value"),
    )
    return held.join(recent, ["as_of", "symbol"]).select("as_of", "symbol", "live_items", "newest_timestamp", "recent_items", "recent_average_value")


def live_store_job(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Stream item writes into the store and read it at every full hour of the live period."""
    handler = HourlyAnswers(spark, out_dir or stream_dir(spark, "live_store"), epoch_seconds(start), epoch_seconds(end), store_reads)
    start_hourly_answers(read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, max_files), handler).awaitTermination()
    handler.answer_until(handler.end)
    return handler.answers()
