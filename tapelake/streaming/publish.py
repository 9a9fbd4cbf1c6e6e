"""Publishing trade records while exchange messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.operators.ingest import publishable_records
from tapelake.plans.common import stream_dir
from tapelake.schemas import FEED_MESSAGE_SCHEMA
from tapelake.sources.streams import read_table_stream

RECORD_SCHEMA = "key string, value string, seq bigint"


def start_publishing(messages: DataFrame, target: str, checkpoint: str, fmt: str = "json", options: dict[str, str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish each message's trade record under its symbol, once for each ``seq``.

    A redelivery is recognised however late it comes, also after a restart: the
    numbers published so far are the query's state, spread over its tasks by
    number.  File formats write under ``target`` and show readers of that
    folder each batch once, when it is complete.  With ``fmt="kafka"`` the
    records go to the topic in ``options``; a batch that fails half-way is then
    sent again, as the broker's sink gives no stronger promise.
    """
    records = publishable_records(messages.select("seq", "payload")).dropDuplicates(["seq"])
    records = records.select("key", "value", *([] if fmt == "kafka" else ["seq"]))
    writer = records.writeStream.format(fmt).options(**(options or {})).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start() if fmt == "kafka" else writer.start(target)


def published_trades(spark: SparkSession, target: str) -> DataFrame:
    """The records under ``target``, with the fields of their JSON values."""
    trade = F.from_json("value", "symbol string, price double, quantity double, trade_time bigint")
    return spark.read.schema(RECORD_SCHEMA).json(target).select("seq", "key", trade.alias("t")).select("seq", "key", "t.*")


def live_publish_stream_job(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Publish the records of ``feed_messages`` as they stream in and read them back."""
    out = out_dir or stream_dir(spark, "live_publish")
    messages = read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, max_files)
    start_publishing(messages, f"{out}/trades", f"{out}/_checkpoint").awaitTermination()
    return published_trades(spark, f"{out}/trades")
