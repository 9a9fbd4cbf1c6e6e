"""Running Arrow functions in tasks."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tapelake


def ship_package(spark: SparkSession) -> None:
    """Give this package to the session's Python workers, once per Spark application.

    Functions that run in tasks import this package.  It travels as a zip file
    through Spark, so it need not be installed on the executors.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tapelake_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(tapelake.__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="tapelake-"), "tapelake"), "zip", root, "tapelake")
    sc.addPyFile(archive)
    sc._tapelake_shipped = True


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
