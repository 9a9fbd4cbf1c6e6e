"""Session helpers: shared output folders and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Return a folder under the cluster's shared checkpoint directory.

    Jobs that write tables, stream checkpoints or cut lineage put their files
    here.  The folder comes from ``spark.checkpoint.dir`` (or the directory
    already set on the SparkContext).  Only a local session without one gets a
    fresh scratch folder, because a machine-local folder is not visible to the
    executors of a real cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="tapelake-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part}"
    return path


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tapelake") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TAPELAKE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
