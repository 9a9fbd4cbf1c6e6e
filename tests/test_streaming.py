"""Streaming queries equal their batch counterparts, across micro-batches and restarts."""

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from tapelake.operators import ingest as I
from tapelake.operators import live as L
from tapelake.operators import panels as P
from tapelake.plans import serving_jobs
from tapelake.schemas import BASELINE_SCHEMA, FEED_MESSAGE_SCHEMA, SPEED_ITEM_SCHEMA, WATCH_PAIR_SCHEMA, WATCHLIST_SCHEMA
from tapelake.sources.streams import read_table_stream
from tapelake.streaming import monitor, recent, rolling, speed

ITEM_KEYS = ["symbol", "timestamp", "price", "quantity", "volume_usd", "ttl", "trade_id", "seq"]


def split_table(spark, src_root, name, parts, seed=7):
    """Copy a table into ``parts`` files, each with a random share of the rows, under a new root."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet")).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    folder = os.path.join(root, f"{name}.parquet")
    for i in range(parts):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return root, folder


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_speed_ingest_stream_equals_batch_and_restarts(spark, sf001):
    root, folder = split_table(spark, sf001, "feed_messages", 4)
    batch = L.upsert_latest(I.to_speed_items(I.parse_trade_payloads(spark.read.parquet(folder))))
    want = rows(batch, ITEM_KEYS)

    # First run sees two of the four files, then the rest arrives and the query restarts.
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    hidden = os.path.join(root, "later")
    os.makedirs(hidden)
    for f in files[2:]:
        os.rename(os.path.join(folder, f), os.path.join(hidden, f))
    out = tempfile.mkdtemp(prefix="speed-out-")
    src = read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, 1)
    speed.start_speed_ingest(src, out).awaitTermination()
    for f in files[2:]:
        os.rename(os.path.join(hidden, f), os.path.join(folder, f))
    src = read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, 1)
    speed.start_speed_ingest(src, out).awaitTermination()
    speed.start_speed_ingest(read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, 1), out).awaitTermination()

    assert rows(speed.stored_items(spark, out), ITEM_KEYS) == want
    counts = spark.read.parquet(f"{out}/counts")
    assert counts.select("batch_id").distinct().count() == 4
    total = counts.agg(F.sum("processed"), F.sum("errors")).first()
    assert total[0] + total[1] == spark.read.parquet(folder).count()
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == total[1] and rejects.filter(F.col("reason").isNull()).count() == 0


def test_ingest_totals_stream(spark, sf001):
    root, folder = split_table(spark, sf001, "feed_messages", 3)
    out = tempfile.mkdtemp(prefix="totals-")
    speed.start_ingest_totals(read_table_stream(spark, root, "feed_messages", FEED_MESSAGE_SCHEMA, 1), out).awaitTermination()
    got = speed.latest_totals(spark, out).first()
    parsed = I.parse_trade_payloads(spark.read.parquet(folder))
    assert (got["processed"], got["errors"]) == (
        parsed.filter("reason IS NULL").count(), parsed.filter("reason IS NOT NULL").count())


def test_recent_trades_stream_equals_batch(spark, sf001):
    root, folder = split_table(spark, sf001, "speed_log", 4)
    out = tempfile.mkdtemp(prefix="recent-")
    recent.start_recent_items(read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, 1), out).awaitTermination()
    got = recent.current_recent(spark, out)
    want = L.recent_items(L.upsert_latest(spark.read.parquet(folder)))
    cols = ["symbol", "rank", "timestamp", "price", "seq"]
    assert rows(got, cols) == rows(want, cols)
    assert got.groupBy("symbol").count().agg(F.max("count")).first()[0] <= 50


def test_monitor_stream_final_panels(spark, sf001):
    root, folder = split_table(spark, sf001, "speed_log", 3)
    out = tempfile.mkdtemp(prefix="monitor-")
    w = spark.read.parquet(os.path.join(sf001, "watchlist.parquet"))
    p = spark.read.parquet(os.path.join(sf001, "watch_pairs.parquet"))
    b = spark.read.parquet(os.path.join(sf001, "baseline_defaults.parquet"))
    monitor.start_monitor(read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, 1), w, p, b, out).awaitTermination()
    snaps = spark.read.parquet(f"{out}/snapshots").orderBy("batch_id").collect()
    assert [s["batch_id"] for s in snaps] == [0, 1, 2]
    last = json.loads(snaps[-1]["snapshot"])
    clock = int(spark.read.parquet(folder).agg(F.max("updated_at")).first()[0].timestamp())
    means = L.recent_average_value(L.live_items(spark.read.parquet(folder), clock))
    want = {r["symbol"]: r["status"] for r in P.liquidity_health(means, w, b).collect()}
    assert {k: v["status"] for k, v in last["liquidity_health"].items()} == want


def test_rolling_append_counts_each_key_by_its_latest_write(spark):
    """Two writes of one millisecond give the same windows in one micro-batch and in two."""
    t0 = 1_782_864_000_000
    early = [(1, "A", t0, 10.0, 1.0, 10.0), (3, "A", t0 + 1000, 10.0, 2.0, 20.0)]
    late = [(2, "A", t0, 10.0, 4.0, 40.0), (4, "A", t0 + 3_600_000, 10.0, 1.0, 10.0)]

    def emitted(batches):
        root = tempfile.mkdtemp(prefix="rolling-src-")
        for batch in batches:
            rows_ = [(*r, dt.datetime(2026, 7, 1), r[2] // 1000 + 86400, None) for r in batch]
            spark.createDataFrame(rows_, SPEED_ITEM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/speed_log.parquet")
            time.sleep(0.01)  # files are streamed in the order of their times
        out = tempfile.mkdtemp(prefix="rolling-")
        rolling.start_rolling_append(read_table_stream(spark, root, "speed_log", SPEED_ITEM_SCHEMA, 1), out).awaitTermination()
        return rows(spark.read.parquet(f"{out}/windows"), ["symbol", "window_start", "trades", "total_value", "vwap"])

    once = emitted([early + late])
    assert [r[2:] for r in once] == [(2, 60.0, 10.0)] * 5
    assert emitted([early, late]) == once


def test_published_records_are_stored_once_across_reruns(spark):
    """Made-up messages: a redelivery, a replaced millisecond, a message without ``data`` and one that is not JSON."""
    def wrapped(symbol, price, time_ms):
        return json.dumps({"stream": "x", "data": {"s": symbol, "p": price, "q": "2", "T": time_ms}})

    messages = [
        (1, wrapped(" a", "10", 1_782_864_000_001)), (1, wrapped(" a", "10", 1_782_864_000_001)),
        (5, wrapped("B", "30", 1_782_864_000_002)), (4, wrapped("B", "20", 1_782_864_000_002)),
        (6, '{"symbol": "C", "price": 1, "quantity": 1, "trade_time": 1782864000000}'), (7, "nothing"), (8, None),
    ]
    root, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="store-")
    spark.createDataFrame(
        [(seq, None, None, None, payload) for seq, payload in messages], FEED_MESSAGE_SCHEMA
    ).write.parquet(f"{root}/feed_messages.parquet")
    want = [
        (" a", 1_782_864_000_001, 10.0, 2.0, 20.0, 1_782_950_400, None, 1),
        ("B", 1_782_864_000_002, 30.0, 2.0, 60.0, 1_782_950_400, None, 5),
    ]
    assert rows(speed.producer_to_store_stream_job(spark, root, out), ITEM_KEYS) == want
    assert rows(speed.producer_to_store_stream_job(spark, root, out), ITEM_KEYS) == want


def test_half_written_state_is_not_read(spark):
    out = tempfile.mkdtemp(prefix="state-")
    item = [(1, "A", 1, 1.0, 1.0, 1.0, dt.datetime(2026, 7, 1), 86400, None)]
    spark.createDataFrame(item, SPEED_ITEM_SCHEMA).write.parquet(recent._version_path(f"{out}/state", 0))
    os.makedirs(recent._version_path(f"{out}/state", 1))
    assert rows(recent.current_recent(spark, out), ["symbol", "rank", "seq"]) == [("A", 1, 1)]


def test_live_messages_and_history_meet_in_the_dashboard(spark):
    """Made-up messages and trades with hand-computed panels."""
    root, out = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="live-out-")

    def put(name, data, schema):
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")

    def message(seq, symbol, price, quantity, time_ms):
        payload = json.dumps({"symbol": symbol, "price": price, "quantity": quantity, "trade_time": time_ms})
        return seq, None, None, None, payload

    live, expired = 1_783_120_000_000, 1_783_000_000_000
    put("feed_messages", [
        message(1, "A", 110.0, 1.0, live), message(2, "A", 101.0, 0.6, live), message(3, "B", 50.0, 1.0, live),
        message(4, "C", 9.0, 1.0, expired), (5, None, None, None, "nothing"),
    ], FEED_MESSAGE_SCHEMA)
    may = 1_777_600_000_000_000
    trade = "file_name string, trade_id long, price double, quantity double, quote_quantity double, trade_time long, is_buyer_maker boolean, is_best_match boolean"
    put("trade_tape", [("A-trades-2026-05.csv", 1, 100.0, 1.0, 100.0, may, True, True)], trade)
    put("baseline_defaults", [("A", 1.0, 1.0, 1.0, 1.0, 1.0), ("B", 50.0, 200.0, 1.0, 1.0, 1.0)], BASELINE_SCHEMA)
    put("watchlist", [("A", "a", 1), ("B", "b", 2), ("C", "c", 3)], WATCHLIST_SCHEMA)
    put("watch_pairs", [("A <-> B", "A", "B"), ("A <-> C", "A", "C")], WATCH_PAIR_SCHEMA)

    got = rows(serving_jobs.live_dashboard_job(spark, root, out), ["panel", "name", "score", "status", "badge"])
    assert got == [
        ("contagion", "A <-> B", 0.5, "Medium", "yellow"),  # 0.35 + 15 * (1/100 + 0)
        ("contagion", "A <-> C", 0.5, "Medium", "yellow"),  # C has no live item
        ("liquidity_health", "A", 0.61, "Warning", "yellow"),  # 60.6 against 100
        ("liquidity_health", "B", 0.25, "Liquidity Crisis", "red"),  # 50 against 200
        ("liquidity_health", "C", 0.0, "No Data", "gray"),
    ]
    snapshot = json.loads(spark.read.parquet(f"{out}/snapshot").first()["snapshot"])
    assert set(snapshot) == {"liquidity_health", "contagion", "live_ticker", "batch_trends"}
    assert snapshot["batch_trends"]["A"]["vwap"] == 100.0
    assert rows(spark.read.parquet(f"{out}/rejects"), ["seq", "reason"]) == [(5, "not_json")]
