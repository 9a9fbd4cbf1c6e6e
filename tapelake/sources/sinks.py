"""Writers for views, item logs, rejects and published records."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a dataset; with ``overwrite`` a rerun replaces the earlier output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_views(views: dict[str, DataFrame], root: str, partition_by: str = "symbol", parallel: int = 8) -> dict[str, int]:
    """Write each view to ``<root>/<name>`` partitioned by ``partition_by``, replacing old output.

    Returns the number of rows written per view, observed while writing (no
    second pass over the output).  Views are aggregates, sized by symbols and
    months rather than by trades, so each is first clustered on the
    partition column: every symbol folder then gets one file instead of one
    per upstream task.  The views are independent jobs, submitted from
    ``parallel`` driver threads so the scheduler runs them side by side.
    """
    rows: dict[str, int] = {}

    def write(name: str) -> None:
        df = views[name]
        path = f"{root.rstrip('/')}/{name}"
        if partition_by in df.columns:
            df = df.repartition(partition_by)
        # Observed in the write stage itself, so each task's count is applied once.
        seen = Observation(name)
        write_parquet(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, [partition_by] if partition_by in df.columns else None)
        rows[name] = seen.get["rows"]

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(views)))) as pool:
        for f in [pool.submit(write, name) for name in views]:
            f.result()
    return rows


def rows_table(spark: SparkSession, rows: dict[str, int], order: list[str] | None = None) -> DataFrame:
    """The per-view row counts as a small ``view, rows`` table."""
    names = order or list(rows)
    return spark.createDataFrame([(n, int(rows[n])) for n in names], "view string, rows bigint")


def publish_records(records: DataFrame, target: str, fmt: str = "json", options: dict[str, str] | None = None, mode: str = "append", carry: tuple[str, ...] = ()) -> None:
    """Publish ``key``/``value`` records.

    With ``fmt='kafka'`` the records go to a topic (``options`` carries
    ``kafka.bootstrap.servers`` and ``topic``) and the broker partitions them by
    key.  Any file format writes the records under ``target`` instead, after
    those already there or, with ``mode="overwrite"``, in their place.  Files
    also hold the columns in ``carry``, such as a sequence number, since they
    keep no order of their own as a broker does.
    """
    if fmt == "kafka":
        records.select("key", "value").write.options(**(options or {})).format("kafka").save()
    else:
        records.select("key", "value", *carry).write.options(**(options or {})).mode(mode).format(fmt).save(target)
