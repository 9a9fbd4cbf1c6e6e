"""Jobs over the latency probe's logs (``api_requests``, ``ticker_observations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators import probe as R
from tapelake.plans.common import job_dir, table


def ticker_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return R.ticker_freshness(table(spark, root, "ticker_observations"))


def latency_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return R.latency_summary(table(spark, root, "api_requests"))


def latency_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return R.latency_percentiles(table(spark, root, "api_requests"))


def latency_by_ingest_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot response time per minute against the rate at which live messages arrived."""
    return R.latency_by_ingest_rate(table(spark, root, "api_requests"), table(spark, root, "feed_messages", ["arrival_time"]))


def benchmark_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One report row, also written as one JSON document to ``<out_dir>/report``."""
    out = out_dir or job_dir(spark, "benchmark_report", root)
    report = R.benchmark_report(table(spark, root, "api_requests"), table(spark, root, "ticker_observations"))
    report.select(F.to_json(F.struct(*report.columns)).alias("value")).coalesce(1).write.mode("overwrite").text(
        f"{out}/report"
    )
    return spark.read.json(f"{out}/report", schema=report.schema)
