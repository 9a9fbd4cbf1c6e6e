"""Exact top-N per group without sorting every row.

A window ``row_number() <= n`` makes Spark sort each map task's rows before
the shuffle, which costs O(rows log rows) over the whole input.  When the
ranking starts with one numeric column (largest first), a floor can be found
with hash aggregation instead: rows are hashed into ``buckets`` per group and
the ``n``-th largest bucket maximum is taken.  Those ``n`` maxima come from
``n`` different rows, so at least ``n`` rows reach the floor and every row of
the top ``n`` is at or above it.  Only rows at or above the floor (a few more
than ``n`` per group) are ranked by the window.  A group with fewer than
``n`` non-NULL bucket maxima keeps all its rows, which keeps the result exact
in every case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.columns import stage_small

DEFAULT_BUCKETS = 1024


def top_n_per_group(
    df: DataFrame,
    by: list[str],
    primary: str,
    tiebreak: list[Column],
    n: int,
    rank: str = "rank",
    hash_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Rows ranked 1..n per ``by`` group by ``primary`` descending (NULLs last), then ``tiebreak``."""
    bucket = F.pmod(F.xxhash64(*(hash_cols or df.columns)), F.lit(buckets))
    maxima = (
        df.groupBy(*by, bucket.alias("_bucket"))
        .agg(F.max(primary).alias("_max"))
        .filter(F.col("_max").isNotNull())
    )
    nth = Window.partitionBy(*by).orderBy(F.col("_max").desc())
    floors = maxima.withColumn("_r", F.row_number().over(nth)).filter(F.col("_r") == n).select(*by, F.col("_max").alias("_floor"))
    # One row per group, written once: broadcast when the measured count is small, else a shuffle join.
    candidates = df.join(stage_small(floors, max_broadcast_rows), by, "left").filter(F.col("_floor").isNull() | (F.col(primary) >= F.col("_floor")))
    order = Window.partitionBy(*by).orderBy(F.col(primary).desc_nulls_last(), *tiebreak)
    return candidates.drop("_floor").withColumn(rank, F.row_number().over(order)).filter(F.col(rank) <= n)
