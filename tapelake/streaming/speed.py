"""Live ingest as a stream: parse, value, store, quarantine and count each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.operators.ingest import ITEM_COLUMNS, parse_trade_payloads, publishable_records, rejects, to_speed_items
from tapelake.plans.common import stream_dir
from tapelake.schemas import FEED_MESSAGE_SCHEMA
from tapelake.sources.sinks import publish_records, write_parquet
from tapelake.sources.streams import read_stream, read_table_stream
from tapelake.sources.tables import read_table
from tapelake.streaming.item_store import ItemStore


def ingest_batch(out_dir: str):
    """A ``foreachBatch`` function writing items, rejects and counts under ``batch_id=<id>``.

    Overwriting the batch's own folders makes a replayed batch idempotent.
    The parsed batch is persisted because two outputs read it; messages are
    counted while the items are written, without a pass of their own.  The
    items also join the store of :func:`stored_items`.
    """
    store = None

    def run(batch: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store or item_store(batch.sparkSession, out_dir)
        parsed = parse_trade_payloads(batch.select("seq", "payload")).withColumn("updated_at", F.current_timestamp())
        parsed.persist()
        try:
            seen = Observation("ingest")
            counted = parsed.observe(
                seen,
                F.count_if(F.col("reason").isNull()).alias("processed"),
                F.count_if(F.col("reason").isNotNull()).alias("errors"),
            )
            items = to_speed_items(counted, updated_at=F.col("updated_at"))
            write_parquet(items, f"{out_dir}/speed_log/batch_id={batch_id}")
            store.add(f"{out_dir}/speed_log/batch_id={batch_id}", batch_id)
            write_parquet(rejects(parsed), f"{out_dir}/rejects/batch_id={batch_id}")
            counts = [(seen.get["processed"], seen.get["errors"])]
            write_parquet(batch.sparkSession.createDataFrame(counts, "processed bigint, errors bigint").coalesce(1), f"{out_dir}/counts/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return run


def start_speed_ingest(messages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query over a stream of ``seq, payload`` messages."""
    writer = (
        messages.writeStream.foreachBatch(ingest_batch(out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def record_items(records: DataFrame) -> DataFrame:
    """Published ``seq, value`` records as stored items, stamped with the processing time."""
    trade = F.from_json("value", "symbol string, price double, quantity double, trade_time bigint")
    parsed = records.select("seq", trade.alias("_t")).select(
        "seq", "_t.*", F.lit(None).cast("string").alias("trade_id"), F.lit(None).cast("string").alias("reason")
    )
    return to_speed_items(parsed)


def start_record_store(records: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Store a stream of published records under ``<out_dir>/speed_log``, one folder per micro-batch."""

    store = item_store(records.sparkSession, out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_parquet(record_items(batch), f"{out_dir}/speed_log/batch_id={batch_id}")
        store.add(f"{out_dir}/speed_log/batch_id={batch_id}", batch_id)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def producer_to_store_stream_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish exchange messages as trade records, read the records back as a stream and store their items."""
    out = out_dir or stream_dir(spark, "producer_to_store")
    records = publishable_records(read_table(spark, root, "feed_messages", ["seq", "payload"]))
    publish_records(records, f"{out}/trades", mode="overwrite", carry=("seq",))
    published = read_stream(spark, "json", "key string, value string, seq bigint", path=f"{out}/trades")
    start_record_store(published, out).awaitTermination()
    return stored_items(spark, out)


def item_store(spark: SparkSession, out_dir: str) -> ItemStore:
    """The store that an ingest stream keeps beside its log, merged as batches come in."""
    return ItemStore(spark, f"{out_dir}/items")


def stored_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The speed table: the latest write per symbol and millisecond."""
    return item_store(spark, out_dir).items().select(*ITEM_COLUMNS)


def speed_ingest_stream_job(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the ingest stream over ``feed_messages`` until caught up and return the speed table."""
    out = out_dir or stream_dir(spark, "speed_ingest_stream")
    stream = read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, max_files)
    start_speed_ingest(stream, out).awaitTermination()
    return stored_items(spark, out)


def start_ingest_totals(messages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running processed and error totals as a stateful aggregate in complete mode."""
    parsed = parse_trade_payloads(messages.select("seq", "payload"))
    totals = parsed.groupBy().agg(
        F.count_if(F.col("reason").isNull()).alias("processed"),
        F.count_if(F.col("reason").isNotNull()).alias("errors"),
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{out_dir}/totals/batch_id={batch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(run)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals written by the latest micro-batch."""
    t = spark.read.parquet(f"{out_dir}/totals")
    last = t.groupBy().agg(F.max("batch_id").alias("batch_id"))
    return t.join(last, "batch_id").select("processed", "errors")


def ingest_counts_stream_job(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or stream_dir(spark, "ingest_counts_stream")
    stream = read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, max_files)
    start_ingest_totals(stream, out).awaitTermination()
    return latest_totals(spark, out)
