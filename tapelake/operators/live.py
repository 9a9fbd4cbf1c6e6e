"""The live store: upsert, expiry, newest items and store health.

The store keeps one item per (symbol, event millisecond); a later write
replaces an earlier one, and an item expires 24 hours after its event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.operators.topn import top_n_per_group
from tapelake.schemas import SPEED_ITEM_COLUMNS

DEFAULT_RECENT = 50
#: Event times from here on (the year 9999) can't be shown as timestamps.
LAST_TIMESTAMP_MS = 253_402_300_800_000


def event_time():
    """The items' event time; NULL where it is too far off for a timestamp."""
    return F.timestamp_millis(F.when(F.col("timestamp").between(-LAST_TIMESTAMP_MS, LAST_TIMESTAMP_MS - 1), F.col("timestamp")))


def upsert_latest(items: DataFrame, keys: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """One item per key (default ``symbol, timestamp``), the latest write winning.

    Writes are ordered by ``order`` (default ``seq`` then ``updated_at``), the
    largest winning.  Shuffles once on the full key, so a hot symbol is spread
    over many tasks.  Idempotent: applying it again changes nothing.
    """
    keys = keys or ["symbol", "timestamp"]
    order = order or ["seq", "updated_at"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return items.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def expire_items(items: DataFrame, as_of: int) -> DataFrame:
    """Items still live at ``as_of`` (epoch seconds): ``ttl > as_of``."""
    return items.filter(F.col("ttl") > F.lit(as_of))


def live_items(log: DataFrame, as_of: int) -> DataFrame:
    """The latest write per key among items live at ``as_of``.

    Expired writes are dropped first, where the scan can skip them.  That is
    exact because expiry follows from the event time, so all writes of a key
    expire together.
    """
    return upsert_latest(expire_items(log, as_of))


def recent_items(items: DataFrame, n: int = DEFAULT_RECENT, by: list[str] | None = None) -> DataFrame:
    """The newest ``n`` items per symbol by event time, ``rank`` 1 for the newest.

    The literal bound lets Spark cut each task's rows to ``n`` per group before
    the shuffle, which keeps a hot symbol's group small.
    """
    by = by or ["symbol"]
    w = Window.partitionBy(*by).orderBy(F.col("timestamp").desc(), F.col("seq").desc())
    return items.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def latest_items(items: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The item with the largest event time per symbol."""
    return recent_items(items, 1, by).drop("rank")


def recent_average_value(items: DataFrame, n: int = DEFAULT_RECENT, by: list[str] | None = None) -> DataFrame:
    """Mean ``volume_usd`` of the newest ``n`` items, divided by how many were actually there."""
    by = by or ["symbol"]
    return (
        recent_items(items, n, by)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("items"), (F.sum("volume_usd") / F.count(F.lit(1))).alias("mean_value"))
    )


def same_millisecond_collisions(log: DataFrame) -> DataFrame:
    """Per symbol: keys written by two or more distinct writes, and how many items those lost."""
    per_key = (
        log.select("symbol", "timestamp", "seq")
        .distinct()
        .groupBy("symbol", "timestamp")
        .agg(F.count(F.lit(1)).alias("writes"))
        .filter(F.col("writes") >= 2)
    )
    return per_key.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("collided_keys"),
        F.sum(F.col("writes") - 1).alias("replaced_items"),
    )


def _lag_ms(written: str):
    """Milliseconds from event to write; event times beyond the range of microseconds lose the fraction."""
    micros = F.unix_micros(written)
    exact = F.try_subtract(micros, F.try_multiply("timestamp", F.lit(1000))) / F.lit(1000.0)
    return F.coalesce(exact, micros / F.lit(1000.0) - F.col("timestamp").cast("double"))


def ingest_lag_summary(log: DataFrame, late_ms: float = 60_000.0) -> DataFrame:
    """Per symbol: delay from event time to first write, over distinct writes (replays ignored)."""
    first_write = log.groupBy("seq", "symbol", "timestamp").agg(F.min("updated_at").alias("first_write"))
    lag = _lag_ms("first_write")
    return (
        first_write.withColumn("lag_ms", lag)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.avg("lag_ms").alias("mean_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count_if(F.col("lag_ms") > F.lit(late_ms)).alias("late_items"),
        )
    )


def ingest_lag_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: approximate p50, p95 and p99 of event-to-first-write delay in ms, over distinct writes.

    The tail of the delay is what a mean freshness figure hides; the
    percentiles merge mergeable sketches across tasks.
    """
    first_write = log.groupBy("seq", "symbol", "timestamp").agg(F.min("updated_at").alias("first_write"))
    lag = _lag_ms("first_write")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return first_write.groupBy("symbol").agg(F.count(F.lit(1)).alias("items"), q.alias("_q")).select(
        "symbol", "items", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p95_lag_ms"), F.col("_q")[2].alias("p99_lag_ms")
    )


def rolling_metrics(items: DataFrame, minutes: int = 5, every: int = 1) -> DataFrame:
    """Sliding event-time windows of ``minutes``, one starting ``every`` so many: trades, total and mean value, VWAP.

    Items are first summed in panes as long as the slide, of which each window
    merges a fixed number; so what is repeated for every window is a pane's
    sums, never an item.  Works on a batch or a streaming DataFrame (add a
    watermark for append mode).  An item whose time is too far off for a
    timestamp is in no window.
    """
    if minutes % every:
        raise ValueError("a window must be made of whole slides")
    ts = event_time() if "event_time" not in items.columns else F.col("event_time")
    panes = items.groupBy("symbol", F.window(ts, f"{every} minutes").alias("_pane")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume_usd").alias("total_value"), F.sum("quantity").alias("_qty")
    )
    windows = panes.groupBy("symbol", F.window(F.window_time("_pane"), f"{minutes} minutes", f"{every} minutes").alias("w"))
    return windows.agg(*[F.sum(c).alias(c) for c in ("trades", "total_value", "_qty")]).select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "trades",
        "total_value",
        (F.col("total_value") / F.col("trades")).alias("mean_value"),
        F.try_divide(F.col("total_value"), F.col("_qty")).alias("vwap"),
    )


def holder_spans(log: DataFrame, start_epoch: int, end_epoch: int, step_seconds: int = 3600, newest: int | None = None) -> DataFrame:
    """For each write, the grid points (epoch seconds) at which the store held it.

    At as-of ``h`` the store holds, per (symbol, timestamp), the write with the
    largest (seq, updated_at) among writes with ``updated_at <= h``, if its
    ``ttl > h``.  Instead of re-running the upsert for every grid point, each
    write gets the span of grid points where it is the holder: from its first
    grid point at or after its write time until the next write that beats it,
    capped by its expiry.  Window functions run per (symbol, timestamp), so a
    hot symbol is spread over many tasks.  Returns the item columns plus
    ``_from`` and ``_to``; only writes that hold at some grid point remain.

    With ``newest``, only what can be among a symbol's ``newest`` items at some
    grid point is kept.  Of the keys that first show at one grid point, the
    newer ones outlive the older, because expiry follows from event time; so
    all but the ``newest`` of them never count.  The result is then bounded by
    symbols and grid points instead of growing with the log.
    """
    key = ["symbol", "timestamp"]
    rank_key = F.struct("seq", "updated_at")
    step = F.lit(step_seconds).cast("bigint")
    start = F.lit(start_epoch).cast("bigint")
    write_micros = F.unix_micros("updated_at")
    # first grid point at or after the write (grid points are start + i * step)
    first_point = F.greatest(
        start,
        start + F.ceil((write_micros - start * F.lit(1_000_000)) / (step * F.lit(1_000_000))) * step,
    )
    # Of the writes of a key that first show at the same grid point, only the
    # best can ever hold the key; keeping it first (a group limit Spark applies
    # before the shuffle) leaves at most one row per key and grid point, so a
    # key written very often never lands whole in one task.
    per_point = Window.partitionBy(*key, "_from").orderBy(F.col("seq").desc(), F.col("updated_at").desc())
    on_grid = log.filter((F.col("updated_at") <= F.timestamp_seconds(F.lit(end_epoch))) & (F.col("ttl") > start))
    best = (
        on_grid.withColumn("_from", first_point.cast("bigint"))
        .withColumn("_r", F.row_number().over(per_point))
        .filter(F.col("_r") == 1)
        .drop("_r")
    )
    by_point = Window.partitionBy(*key).orderBy("_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    holders = best.withColumn("_best", F.max(rank_key).over(by_point)).filter(F.col("_best") == rank_key)
    # The next holder (in grid order) ends this one's span.
    holders = holders.withColumn("_until", F.lead("_from").over(Window.partitionBy(*key).orderBy("_from")))
    last_live = F.floor((F.col("ttl") - F.lit(1) - start) / step) * step + start
    upper = F.least(
        F.coalesce(F.col("_until") - step, F.lit(end_epoch).cast("bigint")),
        last_live,
        F.lit(end_epoch).cast("bigint"),
    ).cast("bigint")
    spans = holders.withColumn("_to", upper)
    if newest is not None:
        spans = spans.withColumn("_first", F.min("_from").over(Window.partitionBy(*key)))
    spans = spans.filter(F.col("_from") <= F.col("_to"))
    if newest is not None:
        by_first = Window.partitionBy("symbol", "_first").orderBy(F.col("timestamp").desc())
        spans = spans.withColumn("_r", F.dense_rank().over(by_first)).filter(F.col("_r") <= newest)
    return spans.select(*SPEED_ITEM_COLUMNS, "_from", "_to")


def expand_spans(spans: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """One row per (write, grid point) of :func:`holder_spans`, with ``as_of`` as a timestamp.

    A span is bounded by the item lifetime over the step (about 25 points for
    hourly points and a one-day expiry), not by the size of the grid or data.
    """
    step = F.lit(step_seconds).cast("bigint")
    return spans.select(
        *SPEED_ITEM_COLUMNS, F.explode(F.sequence(F.col("_from"), F.col("_to"), step)).alias("_as_of")
    ).select(*SPEED_ITEM_COLUMNS, F.timestamp_seconds("_as_of").alias("as_of"))


def item_hours(log: DataFrame, start_epoch: int, end_epoch: int, step_seconds: int = 3600) -> DataFrame:
    """For each as-of point on the grid, the items the store held then (item columns plus ``as_of``)."""
    return expand_spans(holder_spans(log, start_epoch, end_epoch, step_seconds), step_seconds)


def newest_per_point(held: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` held items per (as_of, symbol), ranked without sorting every held row."""
    return top_n_per_group(
        held, ["as_of", "symbol"], "timestamp", [F.col("seq").desc()], n, hash_cols=["symbol", "timestamp", "seq"]
    )
