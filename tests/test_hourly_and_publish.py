"""Hourly answers, baseline versions, publishing and releases across batches and restarts, on made-up rows."""

import datetime as dt
import json
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from tapelake.plans import history_jobs as J
from tapelake.schemas import BASELINE_SCHEMA, FEED_MESSAGE_SCHEMA, SPEED_ITEM_SCHEMA, WATCH_PAIR_SCHEMA, WATCHLIST_SCHEMA
from tapelake.sources.releases import find_release, release_names
from tapelake.streaming import hourly, monitor, publish

START = 1_782_864_000  # 2026-07-01 00:00 UTC
TRADE = "file_name string, trade_id long, price double, quantity double, quote_quantity double, trade_time long, is_buyer_maker boolean, is_best_match boolean"


def put(spark, root, name, rows, schema, files=1):
    """A table of one file for each part of ``rows``, in order of time."""
    for i in range(files):
        spark.createDataFrame(rows[i::files], schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        time.sleep(0.01)


def writes(n=400, hours=30):
    """Item writes in any order: replaced ones, replays, late ones and some that are expired when written."""
    rng, out = random.Random(9), []
    for seq in range(n):
        event = START + rng.randrange(-20 * 3600, hours * 3600)
        written = max(START, event) + rng.choice([0, 30, 3600, 30 * 3600])
        ts = event // 600 * 600 * 1000
        out.append((seq, rng.choice(["A", "A", "A", "B", "b"]), ts, 10.0 + seq % 7, 1.0, float(seq), dt.datetime.fromtimestamp(written, dt.timezone.utc).replace(tzinfo=None), ts // 1000 + 86_400, None))
    return out + [(*r[:6], r[6] + dt.timedelta(hours=2), *r[7:]) for r in out[::25]]


@pytest.fixture(scope="module")
def period():
    return {"start": "2026-07-01 01:00", "end": "2026-07-02 12:00"}


def expected_reads(rows, first, last):
    out = []
    for hour in range(first, last + 1, 3600):
        held = {}
        for r in rows:
            if r[6].replace(tzinfo=dt.timezone.utc).timestamp() <= hour:
                key = (r[1], r[2])
                held[key] = max(held.get(key, r), r, key=lambda x: (x[0], x[6]))
        for symbol in {k[0] for k in held}:
            live = sorted((r for r in held.values() if r[1] == symbol and r[7] > hour), key=lambda r: -r[2])
            if live:
                newest = live[:50]
                out.append((hour, symbol, len(live), live[0][2], len(newest), round(sum(r[5] for r in newest) / len(newest), 6)))
    return sorted(out)


@pytest.mark.parametrize("files", [1, 3])
def test_every_hourly_read_equals_a_recomputation(spark, period, files):
    root, rows = tempfile.mkdtemp(prefix="hourly-"), writes()
    put(spark, root, "speed_log", rows, SPEED_ITEM_SCHEMA, files)
    out = tempfile.mkdtemp(prefix="hourly-out-")
    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        reads = hourly.live_store_job(spark, root, out, max_files=1, **period).select(F.unix_seconds("as_of").alias("at"), "*").drop("as_of")
    got = sorted((*r[:5], round(r[5], 6)) for r in reads.collect())
    assert got == expected_reads(rows, START + 3600, START + 36 * 3600)


def test_panels_use_the_baselines_in_force(spark, period):
    root = tempfile.mkdtemp(prefix="refresh-")
    at = dt.datetime(2026, 7, 1)
    item = (1, "A", START * 1000, 110.0, 1.0, 50.0, at, START + 86_400, None)
    later = (2, "A", (START + 20 * 3600) * 1000, 110.0, 1.0, 50.0, at + dt.timedelta(hours=20), START + 20 * 3600 + 86_400, None)
    put(spark, root, "speed_log", [item, later], SPEED_ITEM_SCHEMA, 2)
    april, may = 1_776_000_000_000_000, 1_778_000_000_000_000
    put(spark, root, "trade_tape", [("A-trades-2026-04.csv", 1, 100.0, 1.0, 1.0, april, True, True), ("A-trades-2026-05.csv", 2, 50.0, 1.0, 1.0, may, True, True)], TRADE)
    put(spark, root, "baseline_defaults", [("B", 1.0, 1.0, 1.0, 1.0, 1.0)], BASELINE_SCHEMA)
    put(spark, root, "watchlist", [("A", "a", 1)], WATCHLIST_SCHEMA)
    put(spark, root, "watch_pairs", [("A <-> A", "A", "A")], WATCH_PAIR_SCHEMA)
    out = tempfile.mkdtemp(prefix="refresh-out-")
    refreshes = (("1970-01-01 00:00", "2026-04"), ("2026-07-01 10:00", "2026-05"))
    rows = monitor.monitor_refresh_stream_job(spark, root, out, 1, **period, refreshes=refreshes).collect()
    health = {int(r["as_of"].replace(tzinfo=dt.timezone.utc).timestamp() - START) // 3600: (r["score"], r["baseline_month"]) for r in rows if r["panel"] == "liquidity_health"}
    assert health == {h: (0.5, "2026-04") if h < 10 else (1.0, "2026-05") for h in range(1, 37)}
    first = find_release(spark, f"{out}/baselines", release_names(spark, f"{out}/baselines")[0])
    assert first.read(spark, "baselines").where("symbol = 'A'").first()["vwap"] == 100.0  # still readable


def test_records_are_published_once_across_restarts(spark):
    def message(seq, symbol="A", price="1"):
        return (seq, None, None, None, json.dumps({"data": {"s": symbol, "p": price, "q": 2, "T": 1_782_864_000_001}}))

    root, out = tempfile.mkdtemp(prefix="publish-"), tempfile.mkdtemp(prefix="publish-out-")
    put(spark, root, "feed_messages", [message(1), message(2), message(1), (3, None, None, None, "{")], FEED_MESSAGE_SCHEMA, 2)
    assert publish.live_publish_stream_job(spark, root, out, 1).count() == 2
    put(spark, root, "feed_messages", [message(2), message(4, ' é"\n'), message(4, ' é"\n')], FEED_MESSAGE_SCHEMA)
    for _ in range(2):
        got = publish.live_publish_stream_job(spark, root, out, 1)
    assert sorted(map(tuple, got.collect())) == [(s, k, k, 1.0, 2.0, 1_782_864_000_001) for s, k in ((1, "A"), (2, "A"), (4, ' é"\n'))]


def test_views_of_a_release_show_together(spark, monkeypatch):
    day = 86_400_000_000
    april = [("A-trades-2026-04.csv", i, 10.0 + i, 1.0, 1.0, 1_776_000_000_000_000 + i * day, True, True) for i in range(3)]
    may = [("A-trades-2026-05 (1).csv", 9, 5.0, 1.0, 1.0, 1_778_000_000_000_000, True, True), ("A.csv", 1, 1.0, 1.0, 1.0, None, True, True)]
    rows, store = spark.createDataFrame(april + may, TRADE), tempfile.mkdtemp(prefix="releases-")
    write = J.write_views

    def cut_short(views, root, **kw):
        write({"summary": views["summary"]}, root, **kw)
        raise OSError("made-up failure between two views")

    J.release_monthly_views(spark, rows.limit(3), store)
    april_before = find_release(spark, store, "2026-04")
    monkeypatch.setattr(J, "write_views", cut_short)
    with pytest.raises(OSError):
        J.release_monthly_views(spark, rows, store)
    assert find_release(spark, store) == april_before  # readers stay on the former set
    monkeypatch.setattr(J, "write_views", write)
    found = J.release_monthly_views(spark, rows, store)
    assert [(r.name, r.facts["source_trades"], r.facts["rows"]["vwap"], len(r.tables)) for r in found] == [("2026-04", 3, 1, 7), ("2026-05", 4, 2, 7)]
    assert april_before.read(spark, "monthly_ohlcv").count() == 1
    assert found[1].read(spark, "summary").first()["minimum_price"] == 5.0


@pytest.mark.parametrize("order", [1, -1])
def test_disagreeing_copies_open_low_and_close_high(spark, order):
    """Copies of the first and last trade differ in price; times in nanoseconds are far off but harmless."""
    first, last = 1_776_000_000_000_000, 1_776_000_900_000_000
    data = [(1, 5.0, first), (1, 7.0, first), (2, 6.0, first + 1), (3, 4.0, last), (3, 8.0, last), (None, 9.0, last), (4, 3.0, first * 1000)]
    data = [("A-trades-2026-04.csv", i, p, 1.0, 1.0, t, True, True) for i, p, t in data][::order]
    rows = spark.createDataFrame(data, TRADE).coalesce(1)
    trades = J.H.enrich_trades(rows)
    direct = {r["trade_month"]: (r["open"], r["close"]) for r in J.H.monthly_ohlcv(trades).collect()}
    assert direct["2026-04"] == (5.0, 8.0) and len(direct) == 2
    out = tempfile.mkdtemp(prefix="ties-")
    J.run_batch_views(spark, rows, out).collect()
    merged = {r["trade_month"]: (r["open"], r["close"]) for r in spark.read.parquet(f"{out}/monthly_ohlcv").collect()}
    assert merged == direct
    assert J.H.daily_closes(trades).where("day < '2027-01-01'").first()["close"] == 8.0


def test_an_interrupted_monthly_update_is_completed(spark, monkeypatch):
    rows = spark.createDataFrame([(f"A-trades-2026-0{m}.csv", m, float(m), 1.0, 1.0, 1_776_000_000_000_000 + m * 30 * 86_400_000_000, True, True) for m in range(4)], TRADE)
    store, publish_release = tempfile.mkdtemp(prefix="monthly-"), J.publish

    def fail(*_):
        raise OSError("made-up failure before the new state is shown")

    monkeypatch.setattr(J, "publish", fail)
    with pytest.raises(OSError):
        J.update_monthly_views(spark, rows.where("trade_id < 2"), store)
    monkeypatch.setattr(J, "publish", publish_release)
    for part in ("trade_id < 2", "trade_id >= 2", "trade_id >= 2"):
        report = J.update_monthly_views(spark, rows.where(part), store)
        assert report.count() == 2 and {r["trades"] for r in report.collect()} == {1}
    columns = J.H.MARKET_REPORT_COLUMNS
    want = J.H.monthly_market_report(J.H.enrich_trades(rows)).select(*columns).collect()
    assert sorted(map(str, J.read_monthly_views(spark, store).select(*columns).collect())) == sorted(map(str, want))
