"""Keeping the newest items per symbol current while live items stream in.

State is a small table of at most ``n`` items per symbol, rewritten for every
micro-batch as ``<state>/v=<batch id>``.  A batch merges its rows with the
previous version: upsert per (symbol, millisecond), then keep the newest
``n`` per symbol.  Both steps are distributed window operations, and the
top-``n`` step trims each task's rows before the shuffle, so a hot symbol
never lands whole in one task.  An item pushed out of the newest ``n`` can
never return (the ``n`` newer items stay), so the trimmed state is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.operators.live import DEFAULT_RECENT, expire_items, recent_items, upsert_latest
from tapelake.plans.common import stream_dir
from tapelake.schemas import SPEED_ITEM_COLUMNS, SPEED_ITEM_SCHEMA
from tapelake.sources.sinks import write_parquet
from tapelake.sources.streams import complete_names, read_table_stream, remove

_PREFIX = "v="


def _version_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/{_PREFIX}{batch_id:020d}"


def previous_version(spark: SparkSession, state_dir: str, batch_id: int) -> str | None:
    """The newest complete state version written before ``batch_id``."""
    versions = sorted(
        int(n[len(_PREFIX):]) for n in complete_names(spark, state_dir) if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()
    )
    older = [v for v in versions if v < batch_id]
    return _version_path(state_dir, older[-1]) if older else None


def merge_recent(state: DataFrame | None, batch: DataFrame, n: int) -> DataFrame:
    """New state: ``batch`` rows merged into ``state``, upserted, newest ``n`` per symbol."""
    rows = batch.select(*SPEED_ITEM_COLUMNS)
    if state is not None:
        rows = rows.unionByName(state.select(*SPEED_ITEM_COLUMNS))
    return recent_items(upsert_latest(rows), n).drop("rank")


class RecentState:
    """``foreachBatch`` handler maintaining the per-symbol newest-``n`` table.

    With ``expire`` set, items whose ``ttl`` has passed the batch clock (the
    latest write time seen) leave the state.  Versions older than the
    previous one that this handler wrote are removed as it goes.
    """

    def __init__(self, state_dir: str, n: int = DEFAULT_RECENT, expire: bool = False, on_state=None):
        self.state_dir = state_dir
        self.n = n
        self.expire = expire
        self.on_state = on_state
        self._written: list[str] = []
        self._clock = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous_version(spark, self.state_dir, batch_id)
        state = spark.read.parquet(prev) if prev else None
        merged = merge_recent(state, batch, self.n)
        clock = None
        if self.expire:
            # One scalar per batch: the latest write time seen, used as "now" for expiry.
            seen = batch.agg(F.max("updated_at")).first()[0]
            if state is not None:
                before = state.agg(F.max("updated_at")).first()[0]
                seen = max([t for t in (seen, before) if t is not None], default=None)
            if seen is not None and (self._clock is None or seen > self._clock):
                self._clock = seen
            clock = self._clock
            if clock is not None:
                merged = expire_items(merged, int(clock.timestamp()))
        path = _version_path(self.state_dir, batch_id)
        write_parquet(merged, path)
        if self.on_state is not None:
            self.on_state(spark.read.parquet(path), batch_id, clock)
        self._written.append(path)
        while len(self._written) > 2:
            remove(spark, self._written.pop(0))


def start_recent_items(items: DataFrame, out_dir: str, n: int = DEFAULT_RECENT, available_now: bool = True) -> StreamingQuery:
    writer = items.writeStream.foreachBatch(RecentState(f"{out_dir}/state", n)).option(
        "checkpointLocation", f"{out_dir}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_recent(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest state version, ranked newest first per symbol."""
    path = previous_version(spark, f"{out_dir}/state", 2**62)
    if path is None:
        return spark.createDataFrame([], "symbol string, rank int, timestamp bigint, price double, quantity double, volume_usd double, seq bigint")
    return recent_items(spark.read.parquet(path), 2**31 - 1).select(
        "symbol", "rank", "timestamp", "price", "quantity", "volume_usd", "seq"
    )


def recent_trades_stream_job(
    spark: SparkSession, root: str, out_dir: str | None = None, n: int = DEFAULT_RECENT, max_files: int | None = None
) -> DataFrame:
    """Stream ``speed_log`` through the newest-``n`` state and return the final ranking."""
    out = out_dir or stream_dir(spark, "recent_trades_stream")
    stream = read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, max_files)
    start_recent_items(stream, out, n).awaitTermination()
    return current_recent(spark, out)
