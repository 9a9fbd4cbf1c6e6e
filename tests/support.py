"""Comparing Spark results with DuckDB statements and with plain Python results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "trade_tape", "feed_messages", "delivery_batches", "speed_log", "api_requests",
    "ticker_observations", "watchlist", "watch_pairs", "baseline_defaults",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR`` holds one folder per scale)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-7, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, rel=1e-7):
    """Rows equal as multisets; floats compared with a relative tolerance."""
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"\n{x}\n{y}"
