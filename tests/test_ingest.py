"""Live payload parsing and envelope decoding against a plain-Python reading of the same rules."""

import base64
import binascii
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from support import data_dir
from tapelake.operators import ingest as I

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\Z")
DIGITS = re.compile(r"^[0-9]+\Z")


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, int, float)):
        return str(v)
    return None


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMERIC.match(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def _integer(v, allow_text=True):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if allow_text and isinstance(v, str) and DIGITS.match(v):
        n = int(v)
        return n if n < 2**63 else None
    return None


def plain_parse(payload):
    """(shape, symbol, price, quantity, trade_time, trade_id, reason) by the documented rules."""
    def rejected(shape, reason):
        return (shape, None, None, None, None, None, reason)

    if payload is None:
        return rejected(None, "not_json")
    try:
        obj = json.loads(payload, object_pairs_hook=_no_dups, parse_constant=_reject_constant)
    except ValueError:
        return rejected(None, "not_json")
    if not isinstance(obj, dict):
        return rejected(None, "not_json")
    if "symbol" in obj:
        shape, src, names = 1, obj, ["symbol", "price", "quantity", "trade_time", "trade_id"]
    elif "data" in obj:
        shape, src, names = 2, obj["data"], ["s", "p", "q", "T", "t"]
    else:
        shape, src, names = 3, obj, ["s", "p", "q", "T", "t"]
    src = src if isinstance(src, dict) else {}
    sym, p, q, t, tid = (src.get(n) for n in names)
    if sym is None or _text(sym) is None or p is None or q is None or t is None:
        return rejected(shape, "missing_field")
    price, qty, tm = _number(p), _number(q), _integer(t)
    if price is None or qty is None or tm is None:
        return rejected(shape, "bad_number")
    if shape == 1:
        trade_id = _text(tid) if tid not in (None, 0, 0.0, "", False) and not isinstance(tid, (list, dict)) else None
    else:
        trade_id = _text(tid)
    return (shape, _text(sym), price, qty, tm, trade_id, None)


def _messages(scale):
    path = os.path.join(data_dir(scale), "feed_messages.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    return path


# Payloads written for this test, covering each shape and each reject reason.
HAND = [
    (1, '{"symbol":"AAAUSD","price":100.0,"quantity":2,"trade_time":1780272000500}', (1, "AAAUSD", 100.0, 2.0, 1780272000500, None, None)),
    (2, '{"data":{"s":"AAAUSD","p":"101.5","q":"2","T":1780272001000,"t":7}}', (2, "AAAUSD", 101.5, 2.0, 1780272001000, "7", None)),
    (3, '{"s":"BBBUSD","p":"10","q":"0.5","T":1780272002000,"t":0}', (3, "BBBUSD", 10.0, 0.5, 1780272002000, "0", None)),
    (4, '{"symbol":"BBBUSD","price":10,"quantity":1,"trade_time":1780272003000,"trade_id":0}', (1, "BBBUSD", 10.0, 1.0, 1780272003000, None, None)),
    (5, '{"symbol":"AAAUSD","data":{"s":"AAAUSD","p":"1","q":"1","T":1}}', (1, None, None, None, None, None, "missing_field")),
    (6, '{"s":"AAAUSD","p":"abc","q":"1","T":1780272004000}', (3, None, None, None, None, None, "bad_number")),
    (7, '{not json', (None, None, None, None, None, None, "not_json")),
    (8, '{"symbol":null,"price":1,"quantity":1,"trade_time":1780272005000}', (1, None, None, None, None, None, "missing_field")),
    (9, '{"symbol":"A","price":1,"price":2,"quantity":1,"trade_time":1}', (None, None, None, None, None, None, "not_json")),
    (10, '[{"s":"A","p":"1","q":"1","T":1}]', (None, None, None, None, None, None, "not_json")),
    (11, '', (None, None, None, None, None, None, "not_json")),
    (12, None, (None, None, None, None, None, None, "not_json")),
    (13, '{"s":"A","p":"NaN","q":"1","T":1}', (3, None, None, None, None, None, "bad_number")),
    (14, '{"s":"A","p":"1,5","q":"1","T":1}', (3, None, None, None, None, None, "bad_number")),
    (15, '{"s":"A","p":"1","q":"1","T":"17"}', (3, "A", 1.0, 1.0, 17, None, None)),
    (16, '{"s":"A","p":"1","q":"1","T":1.5}', (3, None, None, None, None, None, "bad_number")),
    (17, '{"symbol":" a ","price":-1,"quantity":0,"trade_time":5,"trade_id":"x"}', (1, " a ", -1.0, 0.0, 5, "x", None)),
    (18, '{"data":5,"s":"A","p":1,"q":1,"T":1}', (2, None, None, None, None, None, "missing_field")),
    (19, '{"s":"A","p":1e400,"q":1,"T":1}', (3, None, None, None, None, None, "bad_number")),
    (20, '{"s":"A","p":{"v":1},"q":1,"T":1}', (3, None, None, None, None, None, "bad_number")),
    (21, '{"s":"A","p":[1],"q":true,"T":1}', (3, None, None, None, None, None, "bad_number")),
    (22, '{"s":"A","p":1,"q":1,"T":-5,"t":null}', (3, "A", 1.0, 1.0, -5, None, None)),
    (23, '{"s":"A","p":1,"q":1,"T":"-5"}', (3, None, None, None, None, None, "bad_number")),
    (24, '{"symbol":"A","price":1,"quantity":1,"trade_time":2,"trade_id":"0"}', (1, "A", 1.0, 1.0, 2, "0", None)),
    (25, '{"symbol":"A","price":1,"quantity":1,"trade_time":2,"trade_id":false}', (1, "A", 1.0, 1.0, 2, None, None)),
    (26, '  {"s":"A","p":" 2.5 ","q":"1e2","T":3}', (3, "A", 2.5, 100.0, 3, None, None)),
    (27, '{"s":"A","p":"1","q":"1","T":1} trailing', (None, None, None, None, None, None, "not_json")),
    (28, '{"s":"A","p":"1","q":"1","T":1}{"x":1}', (None, None, None, None, None, None, "not_json")),
    (29, '{"s":"A","p":"1","q":"1","T":1},5', (None, None, None, None, None, None, "not_json")),
    (30, '{"s":"A","p":"1","q":"1","T":1,"t":""}\n', (3, "A", 1.0, 1.0, 1, "", None)),
    (31, '{"symbol":"A","price":1,"quantity":1,"trade_time":2,"trade_id":"[]"}', (1, "A", 1.0, 1.0, 2, "[]", None)),
    (32, '{"symbol":"A","price":1,"quantity":1,"trade_time":2,"trade_id":[]}', (1, "A", 1.0, 1.0, 2, None, None)),
    (33, '{"s":"A","p":"1","q":"1","T":"1782864000000\\n"}', (3, None, None, None, None, None, "bad_number")),
]


def test_hand_payloads(spark):
    df = spark.createDataFrame([(s, p) for s, p, _ in HAND], "seq long, payload string")
    got = {r["seq"]: tuple(r[c] for c in ["shape", "symbol", "price", "quantity", "trade_time", "trade_id", "reason"])
           for r in I.parse_trade_payloads(df).collect()}
    for seq, payload, expected in HAND:
        assert got[seq] == expected, (payload, got[seq])
        assert plain_parse(payload) == expected, payload


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_python_on_tables(spark, scale):
    path = _messages(scale)
    df = spark.read.parquet(path).select("seq", "payload")
    got = sorted(
        (r["seq"], r["payload"] or "", tuple(r[c] for c in ["shape", "symbol", "price", "quantity", "trade_time", "trade_id", "reason"]))
        for r in I.parse_trade_payloads(df).collect()
    )
    t = pq.read_table(path, columns=["seq", "payload"]).to_pylist()
    want = sorted((r["seq"], r["payload"] or "", plain_parse(r["payload"])) for r in t)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (g, w)


def test_items_rejects_and_counts(spark):
    df = spark.createDataFrame([(s, p) for s, p, _ in HAND], "seq long, payload string")
    parsed = I.parse_trade_payloads(df)
    items = {r["seq"]: r for r in I.to_speed_items(parsed).collect()}
    assert sorted(items) == [1, 2, 3, 4, 15, 17, 22, 24, 25, 26, 30, 31, 32]
    assert items[1]["volume_usd"] == 200.0 and items[1]["ttl"] == 1780358400 and items[1]["trade_id"] is None
    assert items[2]["volume_usd"] == 203.0 and items[2]["ttl"] == 1780358401 and items[2]["trade_id"] == "7"
    assert items[3]["trade_id"] == "0" and items[4]["trade_id"] is None
    assert all(r["updated_at"] is not None for r in items.values())
    rej = I.rejects(parsed).collect()
    assert len(rej) == len(HAND) - len(items) and all(r["reason"] for r in rej)
    assert any(r["payload"] is None for r in rej)
    counts = {r["reason"]: (r["messages"], r["distinct_seq"]) for r in I.reject_reason_counts(parsed).collect()}
    assert counts == {"not_json": (8, 8), "missing_field": (3, 3), "bad_number": (9, 9)}


def plain_decode(data):
    if data is None:
        return None, "bad_base64"
    if not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data) or len(data) % 4:
        return None, "bad_base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return None, "bad_base64"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_utf8"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelopes_match_plain_python(spark, scale):
    path = os.path.join(data_dir(scale), "delivery_batches.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    batches = spark.read.parquet(path)
    got = {(r["batch_id"], r["position"]): (r["sequence_number"], r["payload"], r["reason"])
           for r in I.decode_envelopes(batches).collect()}
    want, counts = {}, {}
    for b in pq.read_table(path).to_pylist():
        recs = b["records"] or []
        n_ok = 0
        for i, rec in enumerate(recs):
            k = (rec or {}).get("kinesis") or {}
            payload, reason = plain_decode(k.get("data"))
            want[(b["batch_id"], i)] = (k.get("sequenceNumber"), payload, reason)
            if reason is None and plain_parse(payload)[-1] is None:
                n_ok += 1
        counts[b["batch_id"]] = (len(recs), n_ok, len(recs) - n_ok)
    assert got == want
    c = {r["batch_id"]: (r["records"], r["processed"], r["errors"]) for r in I.batch_counts(I.envelope_records(batches)).collect()}
    assert c == counts


def test_hand_envelopes(spark):
    # Records made up for the test: valid, not base64, not UTF-8, no padding.
    def rec(data):
        return {"kinesis": {"partitionKey": "K", "kinesisSchemaVersion": "1.0", "sequenceNumber": "1", "data": data,
                            "approximateArrivalTimestamp": 1.0}, "eventSource": "s", "eventID": "e"}
    good = base64.b64encode(HAND[0][1].encode()).decode()
    rows = [(1, [rec(good), rec("!!!"), rec("/w=="), rec("eyJhIjoxfQ")]), (2, [])]
    schema = spark.read.parquet(os.path.join(data_dir("sf0.01"), "delivery_batches.parquet")).schema
    df = spark.createDataFrame([(b, None, r) for b, r in rows], schema).withColumn("invoked_at", F.current_timestamp())
    dec = {r["position"]: r["reason"] for r in I.decode_envelopes(df).collect()}
    assert dec == {0: None, 1: "bad_base64", 2: "bad_utf8", 3: "bad_base64"}
    c = {r["batch_id"]: (r["records"], r["processed"], r["errors"]) for r in I.batch_counts(I.envelope_records(df)).collect()}
    assert c == {1: (4, 1, 3), 2: (0, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exchange_feed_and_publish(spark, scale):
    path = _messages(scale)
    df = spark.read.parquet(path).select("seq", "payload")
    norm = sorted(tuple(r) for r in I.normalize_exchange_feed(df).collect())
    def order(x):
        return (x[0], x[1], json.dumps(x[2], sort_keys=True))

    pub = sorted(((r["seq"], r["key"], json.loads(r["value"])) for r in I.publishable_records(df).collect()), key=order)
    want_norm, want_pub = [], []
    for r in pq.read_table(path, columns=["seq", "payload"]).to_pylist():
        try:
            obj = json.loads(r["payload"], object_pairs_hook=_no_dups, parse_constant=_reject_constant)
        except (TypeError, ValueError):
            continue
        d = obj.get("data") if isinstance(obj, dict) else None
        if not isinstance(d, dict) or any(d.get(k) is None for k in "spqT") or _text(d["s"]) is None:
            continue
        p, q = _number(d["p"]), _number(d["q"])
        if p is None or q is None:
            continue
        if _integer(d["T"]) is not None:
            want_norm.append((r["seq"], _text(d["s"]), p, q, _integer(d["T"])))
        if _integer(d["T"], allow_text=False) is not None:
            want_pub.append((r["seq"], _text(d["s"]), {"symbol": _text(d["s"]), "price": p, "quantity": q, "trade_time": d["T"]}))
    assert norm == sorted(want_norm)
    assert pub == sorted(want_pub, key=order)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelope_redeliveries_match_plain_python(spark, scale):
    path = os.path.join(data_dir(scale), "delivery_batches.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    got = {r["sequence_number"]: (r["deliveries"], r["batches"], r["consistent"])
           for r in I.envelope_redeliveries(spark.read.parquet(path)).collect()}
    seen = {}
    for b in pq.read_table(path).to_pylist():
        for rec in b["records"] or []:
            k = (rec or {}).get("kinesis") or {}
            if k.get("sequenceNumber") is None:
                continue
            seen.setdefault(k["sequenceNumber"], []).append((b["batch_id"], k.get("data")))
    want = {s: (len(v), len({x for x, _ in v}), len({d for _, d in v}) == 1) for s, v in seen.items()}
    assert got == want


def test_publish_round_trip(spark):
    import tempfile

    from tapelake.sources.sinks import publish_records

    df = spark.createDataFrame([(s, p) for s, p, _ in HAND], "seq long, payload string")
    records = I.publishable_records(df)
    target = tempfile.mkdtemp(prefix="publish-")
    publish_records(records, target)
    back = sorted((r["key"], json.loads(r["value"])["trade_time"]) for r in spark.read.json(target).collect())
    assert back == sorted((r["key"], json.loads(r["value"])["trade_time"]) for r in records.collect())
    # Only wrapped messages with an integer time are published; other top-level keys are ignored.
    assert back == [("AAAUSD", 1), ("AAAUSD", 1780272001000)]


def test_envelope_ingest_job_stores_latest_items(spark):
    import tempfile

    from tapelake.plans.ingest_jobs import envelope_ingest_job

    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="envelope-")
    counts = {r["batch_id"]: (r["processed"], r["errors"]) for r in envelope_ingest_job(spark, root, out).collect()}
    batches = pq.read_table(os.path.join(root, "delivery_batches.parquet")).to_pylist()
    assert {b["batch_id"]: len(b["records"] or []) for b in batches} == {k: p + e for k, (p, e) in counts.items()}
    items = spark.read.parquet(f"{out}/items")
    assert items.count() == items.select("symbol", "timestamp").distinct().count()
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == sum(e for _, e in counts.values())
