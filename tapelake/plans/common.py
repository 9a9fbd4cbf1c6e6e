"""Shared pieces of the jobs: loading tables and choosing output folders."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tapelake.operators.history import enrich_trades
from tapelake.session import fresh_dir, shared_dir
from tapelake.sources.tables import read_table
from tapelake.sources.trade_files import read_trade_tape

# Moment at which live items are judged expired, in epoch seconds
# (2026-07-04 00:00 UTC, the end of the live period in the tables).
DEFAULT_AS_OF = 1783123200


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """A stable output folder per job and input folder, so a rerun replaces or resumes its output."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return shared_dir(spark, "tapelake", job, tag)


def stream_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a stream job.

    A stream's checkpoint remembers which files it has read, so a run that is
    not meant to resume an earlier one needs a folder of its own.
    """
    return fresh_dir(spark, "tapelake", job)


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Enriched historical trades from ``trade_tape``."""
    return enrich_trades(read_trade_tape(spark, root))


def table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, name, columns)


def epoch_seconds(text: str) -> int:
    """'YYYY-MM-DD HH:MM' in UTC as epoch seconds."""
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc).timestamp())


def month_bounds_micros(month: str) -> tuple[int, int]:
    """[start, end) of a 'yyyy-MM' month in epoch microseconds (UTC)."""
    y, m = (int(x) for x in month.split("-"))
    start = datetime(y, m, 1, tzinfo=timezone.utc)
    end = datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=timezone.utc)
    return int(start.timestamp()) * 1_000_000, int(end.timestamp()) * 1_000_000
