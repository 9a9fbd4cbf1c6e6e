"""The merged store of live items against an upsert of every write, on made-up items."""

import datetime as dt
import os
import random
import tempfile

from tapelake.operators.live import expire_items, upsert_latest
from tapelake.schemas import SPEED_ITEM_SCHEMA
from tapelake.streaming.item_store import ItemStore

DAY = 86_400_000


def batches(n, size=40, seed=3):
    """Writes over three event days that often replace earlier ones; two have senseless times."""
    rng, seq, out = random.Random(seed), 0, []
    for _ in range(n):
        rows = []
        for _ in range(size):
            seq += 1
            ts = rng.randrange(60) * 1000 + rng.randrange(3) * DAY
            rows.append((seq, rng.choice(["A", "A", "B"]), ts, 1.0, 2.0, 2.0 * seq, dt.datetime(2026, 7, 1) + dt.timedelta(seconds=seq), ts // 1000 + 86_400, None))
        out.append(rows)
    out[0][0] = (0, "A", 1_782_864_000_000_000_000, 1.0, 1.0, 1.0, dt.datetime(2026, 7, 1), 1_782_864_000_086_400, None)
    out[0][1] = (0, "B", -(2**60), 1.0, 1.0, 1.0, dt.datetime(2026, 7, 1), -(2**60) // 1000, None)
    return out


def content(df):
    return sorted((r["symbol"], r["timestamp"], r["seq"]) for r in df.collect())


def put(spark, rows, folder, batch_id):
    path = f"{folder}/log/{batch_id}"
    spark.createDataFrame(rows, SPEED_ITEM_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def test_reads_touch_few_runs_and_equal_a_full_upsert(spark):
    folder, rows = tempfile.mkdtemp(prefix="items-"), []
    store = ItemStore(spark, folder, fanout=3)
    for i, batch in enumerate(batches(14)):
        rows += batch
        store.add(put(spark, batch, folder, i), i)
        if i == 7:  # a restart delivers the last batch again
            store = ItemStore(spark, folder, fanout=3)
            store.add(put(spark, batch, folder, i), i)
    every = spark.createDataFrame(rows, SPEED_ITEM_SCHEMA)
    runs = store.state().facts["runs"]
    assert [r["level"] for r in runs] == [2, 1, 0, 0]  # 9 + 3 + 1 + 1 batches
    assert content(store.items()) == content(upsert_latest(every))
    assert store.writes().count() < every.count()
    for as_of in (90_000, 86_400 + 86_430, 3 * 86_400):
        assert content(store.items(as_of)) == content(expire_items(upsert_latest(every), as_of))


def test_expired_days_leave_without_being_rewritten(spark):
    folder = tempfile.mkdtemp(prefix="items-")
    store = ItemStore(spark, folder, fanout=2)
    for i, batch in enumerate(batches(2)):
        store.add(put(spark, batch, folder, i), i, own=True)
    (run,) = store.state().facts["runs"]
    assert set(run["days"]) == {"-1", "0", "1", "2", "99999"}
    before = store.items()
    want = content(before)
    # The first event day is over for good two days later; the other folders stay as they are.
    store.add(put(spark, [], folder, 2), 2, expired_at=2 * 86_400)
    first = store.state().facts["runs"][0]["days"]
    assert set(first) == {"1", "2", "99999"} and all(run["days"][d] == p for d, p in first.items())
    assert content(before) == want  # a reader of the former state goes on
    assert content(store.items(2 * 86_400)) == [k for k in want if k[1] // 1000 + 86_400 > 2 * 86_400]
    store.add(put(spark, [], folder, 3), 3, expired_at=2 * 86_400)
    assert not os.path.exists(run["days"]["0"]) and not os.path.exists(f"{folder}/log/0") and os.path.exists(run["days"]["1"])


def test_an_empty_store_has_no_items(spark):
    store = ItemStore(spark, tempfile.mkdtemp(prefix="items-"))
    assert store.items().count() == 0 and store.items(5).columns == store.writes().columns
