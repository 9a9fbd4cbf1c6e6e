"""Baselines as versions, each in force from a moment on, so panels can follow a refresh while they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapelake.sources.releases import Release, find_release, new_folder, publish, release_names
from tapelake.sources.sinks import write_parquet


def publish_baselines(spark: SparkSession, store: str, baselines: DataFrame, since: int, **facts) -> Release:
    """Write ``baselines`` as the version in force from ``since`` (epoch seconds); earlier versions stay readable."""
    folder = new_folder(store)
    write_parquet(baselines, folder)
    return publish(spark, store, Release(f"{since:020d}", {"baselines": folder}, {"since": since, **facts}))


def baseline_versions(spark: SparkSession, store: str) -> list[Release]:
    """All versions, the oldest first."""
    return [find_release(spark, store, name) for name in release_names(spark, store)]


def latest_baselines(spark: SparkSession, store: str) -> DataFrame:
    """The version that came into force last."""
    return find_release(spark, store).read(spark, "baselines")
