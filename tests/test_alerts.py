"""Alarms for live trades far above a symbol's usual value (all messages are made up for the tests)."""

import json
import tempfile
import time

from support import data_dir, duckdb_rows
from tapelake.plans.ingest_jobs import parse_trade_payloads_job
from tapelake.sources.streams import read_stream
from tapelake.streaming.alerts import ALERT_SCHEMA, start_spike_alerts, trade_spike_alerts_job


def message(seq, symbol, price, quantity=1.0):
    return (seq, json.dumps({"symbol": symbol, "price": price, "quantity": quantity, "trade_time": 1_782_864_000_000}))


def test_each_alarm_is_reported_once_across_restarts(spark):
    limits = spark.createDataFrame([("A", 10.0), ("B", 5.0)], "symbol string, threshold double")
    source, out = tempfile.mkdtemp(prefix="messages-"), tempfile.mkdtemp(prefix="alerts-")

    def arrive(*messages):
        spark.createDataFrame(list(messages), "seq bigint, payload string").coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.01)
        stream = read_stream(spark, "parquet", "seq bigint, payload string", path=source)
        start_spike_alerts(stream, limits, out).awaitTermination()
        return sorted((r["seq"], r["symbol"], r["trade_value"]) for r in spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").collect())

    first = [(1, "A", 11.0), (3, "A", 11.0), (4, "B", 6.0)]
    assert arrive(message(1, "A", 11.0), message(1, "A", 11.0), message(2, "A", 10.0), message(3, "A", 11.0), message(4, "B", 3.0, 2.0), message(5, "C", 1e9), (6, "{"), (7, None)) == first
    assert arrive(message(1, "A", 11.0), message(4, "B", 3.0, 2.0), message(8, "B", 7.0)) == [*first, (8, "B", 7.0)]


def test_alarms_over_the_tables(spark):
    root = data_dir("sf0.01")
    _, usual = duckdb_rows(root, """
        SELECT split_part(file_name, '-', 1), avg(price * quantity) + 3 * stddev_samp(price * quantity)
        FROM trade_tape WHERE strftime(make_timestamp(trade_time), '%Y-%m') = '2026-06' GROUP BY 1""")
    limits = dict(usual)
    accepted = {r["seq"]: r for r in parse_trade_payloads_job(spark, root).collect() if r["reason"] is None}
    want = sorted(seq for seq, r in accepted.items() if r["price"] * r["quantity"] > (limits.get(r["symbol"]) or float("inf")))
    assert want and sorted(r["seq"] for r in trade_spike_alerts_job(spark, root).collect()) == want
