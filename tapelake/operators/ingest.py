"""Live ingest: delivered envelopes, payload parsing, stored items, rejects and counts.

Every step is a column expression over a batch or a micro-batch, so one bad
record only sets a ``reason`` on its own row and never fails its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import keep_rows
from tapelake.functions.payloads import base64_reason, parse_exchange_messages, parse_payloads

TTL_SECONDS = 86_400

ITEM_COLUMNS = ["symbol", "timestamp", "price", "quantity", "volume_usd", "ttl", "trade_id", "seq", "updated_at"]


def decode_envelopes(batches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per delivered record: batch id, position, sequence number, partition key, payload, reason.

    ``payload`` is the record's base64 data decoded to UTF-8 text; ``reason`` is
    'bad_base64' or 'bad_utf8' when that fails (payload NULL then).  With
    ``keep_empty`` a batch without records keeps one row with NULL position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = batches.select("batch_id", "invoked_at", explode("records").alias("position", "record"))
    data = F.col("record.kinesis.data")
    rows = rows.select(
        "batch_id",
        "invoked_at",
        "position",
        F.col("record.kinesis.sequenceNumber").alias("sequence_number"),
        F.col("record.kinesis.partitionKey").alias("partition_key"),
        data.alias("_data"),
        F.when(F.col("position").isNotNull(), base64_reason(data)).alias("reason"),
    )
    return rows.select(
        "batch_id",
        "invoked_at",
        "position",
        "sequence_number",
        "partition_key",
        F.when(F.col("position").isNotNull() & F.col("reason").isNull(), F.unbase64("_data").cast("string")).alias("payload"),
        "reason",
    )


def parse_trade_payloads(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Every message with its shape and typed trade fields, or a reject reason."""
    return parse_payloads(messages, payload)


def to_speed_items(parsed: DataFrame, updated_at=None) -> DataFrame:
    """Accepted trades as stored items: value, expiry 24 hours after event time, optional id.

    ``updated_at`` defaults to the processing time of the batch.
    """
    write_time = updated_at if updated_at is not None else F.current_timestamp()
    return keep_rows(parsed, F.col("reason").isNull()).select(
        "symbol",
        F.col("trade_time").alias("timestamp"),
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).alias("volume_usd"),
        (F.floor(F.col("trade_time") / F.lit(1000)) + F.lit(TTL_SECONDS)).cast("bigint").alias("ttl"),
        "trade_id",
        "seq",
        write_time.alias("updated_at"),
    )


def rejects(parsed: DataFrame, payload: str = "payload") -> DataFrame:
    """Messages that could not become a trade, with the payload unchanged and the reason."""
    return keep_rows(parsed, F.col("reason").isNotNull()).select("seq", payload, "reason")


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Rejected messages per reason, with how many distinct ``seq`` among them."""
    return (
        keep_rows(parsed, F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("seq").alias("distinct_seq"))
    )


def batch_counts(records: DataFrame) -> DataFrame:
    """Per delivered batch: records, processed (accepted) and errors (rejected).

    ``records`` holds one row per record (NULL position for an empty batch)
    with its final ``reason``.
    """
    has_record = F.col("position").isNotNull()
    return records.groupBy("batch_id").agg(
        F.count_if(has_record).alias("records"),
        F.count_if(has_record & F.col("reason").isNull()).alias("processed"),
        F.count_if(has_record & F.col("reason").isNotNull()).alias("errors"),
    )


def envelope_records(batches: DataFrame) -> DataFrame:
    """Decode and parse every delivered record; a decode failure is the record's reason."""
    decoded = decode_envelopes(batches, keep_empty=True).withColumnRenamed("reason", "decode_reason")
    parsed = parse_payloads(decoded, "payload")
    return parsed.withColumn("reason", F.coalesce("decode_reason", "reason")).drop("decode_reason").withColumn(
        "reason", F.when(F.col("position").isNotNull(), F.col("reason"))
    )


def envelope_redeliveries(batches: DataFrame) -> DataFrame:
    """Per record sequence number: how often and in how many batches it was delivered.

    A failed batch is handed over again under a new batch id with the same
    records, so a sequence number seen in several batches is a retry.
    ``consistent`` tells whether every delivery carried the same data (NULL
    data equal to NULL).  One aggregate with partial aggregation; the
    distinct batch count aggregates (sequence number, batch) pairs first.
    """
    rows = batches.select("batch_id", "invoked_at", F.explode("records").alias("r")).select(
        "batch_id",
        "invoked_at",
        F.col("r.kinesis.sequenceNumber").alias("sequence_number"),
        F.col("r.kinesis.data").alias("data"),
    )
    stats = rows.filter(F.col("sequence_number").isNotNull()).groupBy("sequence_number").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("invoked_at").alias("first_invoked_at"),
        F.max("invoked_at").alias("last_invoked_at"),
        F.count("data").alias("_n"),
        F.min("data").alias("_lo"),
        F.max("data").alias("_hi"),
    )
    consistent = (F.col("_n") == 0) | ((F.col("_n") == F.col("deliveries")) & (F.col("_lo") == F.col("_hi")))
    return stats.select("sequence_number", "deliveries", "batches", "first_invoked_at", "last_invoked_at", consistent.alias("consistent"))


def normalize_exchange_feed(messages: DataFrame) -> DataFrame:
    """Wrapped exchange messages as ``seq, symbol, price, quantity, trade_time``; the trade id is dropped."""
    return parse_exchange_messages(messages, "payload").select("seq", "symbol", "price", "quantity", "trade_time")


def publishable_records(messages: DataFrame) -> DataFrame:
    """Exchange messages reduced to the four-field record, keyed by symbol.

    ``value`` is JSON with exactly symbol, price, quantity and trade_time; the
    time must be a JSON integer here.
    """
    trades = parse_exchange_messages(messages, "payload", time_as_text=False)
    return trades.select(
        "seq",
        F.col("symbol").alias("key"),
        F.to_json(F.struct("symbol", "price", "quantity", "trade_time")).alias("value"),
    )
