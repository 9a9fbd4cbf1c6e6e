"""Reading named tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
