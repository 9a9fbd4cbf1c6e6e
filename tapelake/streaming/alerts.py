"""Alarms for live trades far above a symbol's usual trade value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.operators.history import enrich_trades, monthly_volatility
from tapelake.operators.ingest import parse_trade_payloads
from tapelake.plans.common import month_bounds_micros, stream_dir
from tapelake.schemas import FEED_MESSAGE_SCHEMA
from tapelake.sources.sinks import write_parquet
from tapelake.sources.streams import complete_names, read_table_stream
from tapelake.sources.trade_files import read_trade_tape

ALERT_SCHEMA = "seq bigint, symbol string, trade_time bigint, price double, quantity double, trade_value double, threshold double"


def value_thresholds(rows: DataFrame, month: str, deviations: float = 3.0) -> DataFrame:
    """Per symbol: the mean trade value of ``month`` plus ``deviations`` standard deviations.

    Symbols with fewer than two valued trades have no threshold.
    """
    low, high = month_bounds_micros(month)
    usual = monthly_volatility(enrich_trades(rows.filter((F.col("trade_time") >= low) & (F.col("trade_time") < high))))
    limit = F.col("avg_trade_value") + deviations * F.col("trade_value_stddev")
    return usual.select("symbol", limit.alias("threshold")).filter(F.col("threshold").isNotNull())


def start_spike_alerts(messages: DataFrame, thresholds: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write an alarm to ``<out_dir>/alerts`` for each live trade whose value is above its symbol's threshold.

    Each message is judged on its own, however late it comes.  A redelivery is
    recognised by its ``seq``, also after a restart; the query's state holds the
    numbers of alarms only, not of all messages.
    """
    parsed = parse_trade_payloads(messages.select("seq", "payload"))
    fields = F.struct("seq", "symbol", "trade_time", "price", "quantity", (F.col("price") * F.col("quantity")).alias("trade_value"))
    # Unpacked from an array, so that no condition of the join is computed by parsing each message again.
    trades = parsed.select(F.explode(F.when(F.col("reason").isNull(), F.array(fields))).alias("trade")).select("trade.*")
    alarms = trades.join(thresholds, "symbol").filter(F.col("trade_value") > F.col("threshold"))
    alarms = alarms.select("seq", "symbol", "trade_time", "price", "quantity", "trade_value", "threshold").dropDuplicates(["seq"])
    writer = alarms.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(f"{out_dir}/alerts")


def trade_spike_alerts_job(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None, month: str = "2026-06") -> DataFrame:
    """Raise alarms over ``feed_messages`` as they stream in, measured against one month of ``trade_tape``.

    The thresholds are stored with the stream, so a restart judges by the same ones.
    """
    out = out_dir or stream_dir(spark, "trade_spike_alerts")
    if "thresholds" not in complete_names(spark, out):
        write_parquet(value_thresholds(read_trade_tape(spark, root), month), f"{out}/thresholds")
    messages = read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, max_files)
    start_spike_alerts(messages, spark.read.parquet(f"{out}/thresholds"), out).awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")
