"""Data-quality checks on historical trade files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import month_from_file, stage, stage_small, symbol_from_file, utc_month
from tapelake.schemas import TRADE_COLUMNS

REQUIRED_TRADE_CELLS = ["trade_id", "price", "quantity", "trade_time"]


def _row_hash(cols: list[str], doubles: set[str]):
    """A hash of whole rows that is equal for rows that group together (NULLs equal, -0.0 = 0.0)."""
    return F.xxhash64(*[(F.col(c) + F.lit(0.0)) if c in doubles else F.col(c) for c in cols])


def validate_trade_files(rows: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Per file: rows, NULL cells, zero quantities, repeated lines and trades outside the file's month.

    Cell counts are one aggregate per file.  Repeated lines are found without
    shuffling every full row: a narrow aggregate on a hash of the whole row
    picks the candidates (hash seen twice or more), and only those rows are
    grouped on all their columns, which keeps the count exact.
    """
    def count_if(cond):
        return F.count_if(cond)

    row_month = utc_month("trade_time")
    cells = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("trade_id").isNull()).alias("null_trade_id"),
        count_if(F.col("price").isNull()).alias("null_price"),
        count_if(F.col("quantity").isNull()).alias("null_quantity"),
        count_if(F.col("trade_time").isNull()).alias("null_time"),
        count_if(F.col("quantity") == 0).alias("zero_quantity"),
        count_if(F.col("trade_time").isNotNull() & ~row_month.eqNullSafe(month_from_file("file_name"))).alias("outside_month"),
    )
    cols = ["file_name", *TRADE_COLUMNS]
    hashed = rows.withColumn("_h", _row_hash(cols, {"price", "quantity", "quote_quantity"}))
    seen_twice = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_h")
    candidates = hashed.join(stage_small(seen_twice, max_broadcast_rows), "_h", "left_semi")
    repeats = (
        candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name").agg(F.sum(F.col("n") - 1).alias("repeated_rows"))
    )
    return cells.join(repeats, "file_name", "left").select(
        "file_name", "rows", "null_trade_id", "null_price", "null_quantity", "null_time", "zero_quantity",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"), "outside_month",
    )


def quarantine_reason(cells: list[str] = REQUIRED_TRADE_CELLS):
    """'missing_<cell>' for the first NULL required cell, else NULL."""
    expr = F.lit(None).cast("string")
    for cell in reversed(cells):
        expr = F.when(F.col(cell).isNull(), F.lit(f"missing_{cell}")).otherwise(expr)
    return expr


def split_quarantine(rows: DataFrame) -> DataFrame:
    """Tag every trade row with ``reason`` (NULL for usable rows) so one pass can write both lanes."""
    return rows.withColumn("reason", quarantine_reason())


def duplicate_trades(rows: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """(symbol, trade_id) pairs seen in two or more rows, with copies, files and whether copies differ.

    A narrow aggregate finds the repeated ids; their rows then go through two
    hash aggregates: per (symbol, trade_id, file) and per (symbol, trade_id).  Equality of the copies is decided per column from
    non-NULL counts and min/max, which is exact with NULL equal to NULL and
    keeps every buffer primitive.
    """
    compared = ["price", "quantity", "quote_quantity", "trade_time", "is_buyer_maker", "is_best_match"]
    tagged = rows.filter(F.col("trade_id").isNotNull()).withColumn("symbol", symbol_from_file("file_name"))
    # Narrow pass: which (symbol, trade_id) occur twice or more.  Only their
    # rows reach the wide aggregate below.
    repeated = tagged.groupBy("symbol", "trade_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).drop("_n")
    per_file = (
        tagged.join(stage_small(repeated, max_broadcast_rows), ["symbol", "trade_id"], "left_semi")
        .groupBy("symbol", "trade_id", "file_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count(c).alias(f"{c}__nn") for c in compared],
            *[F.min(c).alias(f"{c}__lo") for c in compared],
            *[F.max(c).alias(f"{c}__hi") for c in compared],
        )
    )
    per_trade = per_file.groupBy("symbol", "trade_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        *[F.sum(f"{c}__nn").alias(f"{c}__nn") for c in compared],
        *[F.min(f"{c}__lo").alias(f"{c}__lo") for c in compared],
        *[F.max(f"{c}__hi").alias(f"{c}__hi") for c in compared],
    )
    same = F.lit(True)
    for c in compared:
        nn = F.col(f"{c}__nn")
        same = same & ((nn == 0) | ((nn == F.col("copies")) & (F.col(f"{c}__lo") == F.col(f"{c}__hi"))))
    return per_trade.filter(F.col("copies") >= 2).select(
        "symbol", "trade_id", "copies", "files", (~same).alias("differing")
    )


def agreed_trades(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per historical trade on which all files agree, and the rows that are kept apart with a ``reason``.

    A trade is a symbol and trade id.  Its rows with all required cells must
    agree in price, quantity and time (NaN equals NaN); ``copies`` and ``files``
    say how often and in how many files it stands.  If they disagree, all of
    them are kept apart as a ``conflict``.  Rows that miss a cell are kept apart
    for that and never affect a trade.  So copies and rows kept apart add up to
    all rows.
    """
    tagged = split_quarantine(rows).withColumn("symbol", symbol_from_file("file_name"))
    compared = ["trade_time", "price", "quantity"]
    per_file = tagged.filter(F.col("reason").isNull()).groupBy("symbol", "trade_id", "file_name").agg(
        F.count(F.lit(1)).alias("copies"), *[f(c).alias(f"{c}_{f.__name__}") for c in compared for f in (F.min, F.max)]
    )
    per_trade = stage(per_file.groupBy("symbol", "trade_id").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("files"),
        *[f(f"{c}_{f.__name__}").alias(f"{c}_{f.__name__}") for c in compared for f in (F.min, F.max)],
    ))
    agree = F.lit(True)
    for c in compared:
        agree &= F.col(f"{c}_min") == F.col(f"{c}_max")
    clean = per_trade.filter(agree).select("symbol", "trade_id", *[F.col(f"{c}_min").alias(c) for c in compared], "copies", "files")
    conflicts = stage_small(per_trade.filter(~agree).select("symbol", "trade_id", F.lit("conflict").alias("_conflict")), 1_000_000)
    apart = tagged.join(conflicts, ["symbol", "trade_id"], "left").withColumn("reason", F.coalesce("reason", "_conflict"))
    return clean, apart.filter(F.col("reason").isNotNull()).select(*rows.columns, "reason")
