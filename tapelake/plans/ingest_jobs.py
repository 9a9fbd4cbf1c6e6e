"""Batch jobs over live trade messages (``feed_messages``) and delivered batches (``delivery_batches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators import ingest as I
from tapelake.operators.live import upsert_latest
from tapelake.plans.common import job_dir, table
from tapelake.sources.sinks import publish_records, write_parquet


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "feed_messages", ["seq", "payload"])


def parse_trade_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = I.parse_trade_payloads(_messages(spark, root))
    return parsed.select("seq", "shape", "symbol", "price", "quantity", "trade_time", "trade_id", "reason")


def build_speed_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted message as a stored item (no overwrite yet), stamped with the processing time."""
    return I.to_speed_items(I.parse_trade_payloads(_messages(spark, root))).select(*I.ITEM_COLUMNS)


def quarantine_feed_rejects_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every rejected message with its reason to its own table and return it."""
    out = out_dir or job_dir(spark, "feed_rejects", root)
    write_parquet(I.rejects(I.parse_trade_payloads(_messages(spark, root))), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def reject_reason_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return I.reject_reason_counts(I.parse_trade_payloads(_messages(spark, root)))


def normalize_exchange_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return I.normalize_exchange_feed(_messages(spark, root))


def producer_publish_job(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "json") -> DataFrame:
    """Publish the four-field records keyed by symbol and return what was published.

    Without a broker the records go to ``<out_dir>/trades`` as JSON lines with
    ``key`` and ``value``; pass ``fmt='kafka'`` with options to write to a topic.
    """
    out = out_dir or job_dir(spark, "producer_publish", root)
    records = I.publishable_records(_messages(spark, root))
    write_parquet(records, f"{out}/published")
    published = spark.read.parquet(f"{out}/published")
    publish_records(published, f"{out}/trades", fmt, mode="overwrite")  # a rerun replaces its records
    return published


def decode_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    decoded = I.decode_envelopes(table(spark, root, "delivery_batches"))
    return decoded.select("batch_id", "position", "sequence_number", "partition_key", "payload", "reason")


def envelope_redeliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records seen more than once, with their batches and whether the copies agree."""
    return I.envelope_redeliveries(table(spark, root, "delivery_batches")).filter(F.col("deliveries") >= 2)


def ingest_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered batch: records, processed and errors."""
    return I.batch_counts(I.envelope_records(table(spark, root, "delivery_batches")))


def envelope_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decode, parse and store delivered batches; return processed and error counts per batch.

    Records are parsed once and persisted to ``<out_dir>/records``; accepted
    items are then stored as the latest write per symbol and millisecond
    (write order: invocation time, batch id, position) and rejects are kept
    with their reason.  A retried batch counts again under its own id.
    """
    out = out_dir or job_dir(spark, "envelope_ingest", root)
    records = I.envelope_records(table(spark, root, "delivery_batches"))
    write_parquet(records, f"{out}/records")
    stored = spark.read.parquet(f"{out}/records")
    accepted = stored.filter(F.col("position").isNotNull() & F.col("reason").isNull())
    items = accepted.select(
        "symbol",
        F.col("trade_time").alias("timestamp"),
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).alias("volume_usd"),
        (F.floor(F.col("trade_time") / F.lit(1000)) + F.lit(I.TTL_SECONDS)).cast("bigint").alias("ttl"),
        "trade_id",
        F.col("invoked_at").alias("updated_at"),
        "batch_id",
        "position",
    )
    # Latest write wins: order by invocation, then batch id, then record position.
    latest = upsert_latest(items, order=["updated_at", "batch_id", "position"])
    write_parquet(latest, f"{out}/items")
    write_parquet(
        stored.filter(F.col("reason").isNotNull()).select("batch_id", "position", "sequence_number", "payload", "reason"),
        f"{out}/rejects",
    )
    return I.batch_counts(stored).select("batch_id", "processed", "errors")
