"""Historical trade files: headerless CSV with a fixed positional schema.

Each file holds one symbol's trades for one month and is named
``SYMBOL-trades-YYYY-MM.csv``; the symbol is the text before the first '-'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.columns import symbol_from_file
from tapelake.schemas import TRADE_COLUMNS, TRADE_FILE_SCHEMA
from tapelake.sources.tables import read_table


def read_trade_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan headerless trade CSV files with the fixed schema and keep each row's file name.

    One scan covers any number of files (a directory, a glob or a list), so the
    files are read in parallel splits rather than one DataFrame per file.  An
    unparsable cell becomes NULL; no row is dropped.
    """
    df = (
        spark.read.schema(TRADE_FILE_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    return df.select(F.col("_metadata.file_name").alias("file_name"), *TRADE_COLUMNS)


def read_trade_tape(spark: SparkSession, root: str) -> DataFrame:
    """The ``trade_tape`` table: trade file rows already tagged with their file name."""
    return read_table(spark, root, "trade_tape", ["file_name", *TRADE_COLUMNS])


def tag_symbol(rows: DataFrame) -> DataFrame:
    """Add ``symbol`` from ``file_name`` (case and spaces kept)."""
    return rows.withColumn("symbol", symbol_from_file("file_name"))


def union_trades(*frames: DataFrame) -> DataFrame:
    """Concatenate trade frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def trade_rows(rows: DataFrame) -> DataFrame:
    """Trade rows in the published column order: symbol first, then the file's seven columns."""
    return tag_symbol(rows).select("symbol", *TRADE_COLUMNS)
