"""Sliding-window trade metrics emitted once per window in append mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.operators.live import event_time, rolling_metrics
from tapelake.plans.common import stream_dir
from tapelake.schemas import SPEED_ITEM_SCHEMA
from tapelake.sources.streams import read_table_stream


def windowed_items(items: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Items with an event-time column and a watermark ``lateness`` behind the latest event.

    Each (symbol, millisecond) counts once, as its latest write: writes are
    held until the watermark passes their event time, so the outcome does not
    depend on how they were spread over tasks or micro-batches.  Items whose
    time is too far off for a timestamp are left out.
    """
    latest = F.max_by(F.struct("quantity", "volume_usd"), F.struct("seq", "updated_at"))
    return (
        items.filter(event_time().isNotNull())
        .withColumn("event_time", event_time())
        .withWatermark("event_time", lateness)
        .groupBy("symbol", "event_time")
        .agg(latest.alias("_item"))
        .select("symbol", "event_time", "_item.quantity", "_item.volume_usd")
    )


def start_rolling_append(items: DataFrame, out_dir: str, minutes: int = 5, every: int = 1, lateness="10 minutes", available_now=True) -> StreamingQuery:
    metrics = rolling_metrics(windowed_items(items, lateness), minutes, every)
    writer = (
        metrics.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/windows")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rolling_trade_metrics_append_job(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the append-mode windows over ``speed_log`` and return the windows emitted so far.

    Windows still open when the input is exhausted (within the lateness
    allowance of the latest event) are held back, as append mode requires.
    """
    out = out_dir or stream_dir(spark, "rolling_trade_metrics_append")
    stream = read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, max_files)
    start_rolling_append(stream, out).awaitTermination()
    return spark.read.parquet(f"{out}/windows")
