"""Stream sources over table folders and small file-system helpers for stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapelake.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def complete_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the datasets directly under ``path`` whose write finished (they hold ``_SUCCESS``)."""
    return [n for n in list_names(spark, path) if "_SUCCESS" in list_names(spark, f"{path}/{n}")]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created (callers only pass folders they made in the same run)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_stream(
    spark: SparkSession,
    fmt: str,
    schema: StructType | str | None = None,
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Stream any source that Spark has a reader for.

    File formats need ``path`` and ``schema``; a broker such as ``kafka`` takes
    its address and topic as ``options`` and brings its own schema.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_table_stream(
    spark: SparkSession, root: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with an explicit schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its parent folder with a name filter
    (the file source needs a folder).
    """
    path = table_path(root, name)
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    if is_dir(spark, path):
        return read_stream(spark, "parquet", schema, options, path)
    return read_stream(spark, "parquet", schema, options | {"pathGlobFilter": f"{name}.parquet"}, root.rstrip("/"))
