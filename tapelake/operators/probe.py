"""Statistics over the latency probe's logs: request latency and data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import round_half_up, utc_minute

# ISO-8601 date and time with a UTC offset, e.g. 2026-07-01T02:16:10.608000+00:00
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def successful_requests(requests: DataFrame) -> DataFrame:
    """Requests that succeeded with a duration, each request id once (repeated log lines are one request)."""
    return (
        requests.filter(F.col("ok") & F.col("duration_ms").isNotNull())
        .select("request_id", "started_at", "endpoint", "duration_ms")
        .dropDuplicates(["request_id"])
    )


def _zero(c):
    return F.coalesce(round_half_up(c, 2), F.lit(0.0))


def latency_summary(requests: DataFrame) -> DataFrame:
    """Count, mean, min and max duration of successful requests, rounded; zeros when there are none."""
    ok = successful_requests(requests)
    return ok.groupBy().agg(
        F.count(F.lit(1)).alias("requests"),
        _zero(F.avg("duration_ms")).alias("mean_ms"),
        _zero(F.min("duration_ms")).alias("min_ms"),
        _zero(F.max("duration_ms")).alias("max_ms"),
    )


def latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 duration of successful requests per endpoint.

    ``percentile_approx`` merges mergeable sketches across tasks; with the
    default accuracy the rank error is at most count / accuracy.
    """
    ok = successful_requests(requests)
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "endpoint",
        "requests",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def latency_by_ingest_rate(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC minute with a successful request: its count and mean duration, and how fast messages arrived.

    Every delivered message counts towards the rate, usable or not.  Both
    sides are aggregated to minutes before they are joined.
    """
    asked = successful_requests(requests).groupBy(utc_minute(F.unix_micros("started_at")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("duration_ms").alias("mean_ms")
    )
    arrived = messages.groupBy(utc_minute(F.unix_micros("arrival_time")).alias("minute")).agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return asked.filter(F.col("minute").isNotNull()).join(arrived, "minute", "left").select(
        "minute", "requests", "mean_ms", n.alias("messages"), (n / F.lit(60.0)).alias("records_per_second")
    )


def observation_ages(observations: DataFrame) -> DataFrame:
    """Observations whose ticker time parses as ISO-8601 with an offset, with ``age_ms`` >= 0."""
    text = F.col("timestamp")
    parsed = F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))
    age = (F.unix_micros("observed_at") - F.unix_micros(parsed)) / F.lit(1000.0)
    return observations.withColumn("age_ms", age).filter(F.col("age_ms").isNotNull() & (F.col("age_ms") >= 0))


def ticker_freshness(observations: DataFrame) -> DataFrame:
    """Samples kept and their mean age in milliseconds (0.0 when none)."""
    return observation_ages(observations).groupBy().agg(
        F.count(F.lit(1)).alias("samples"), _zero(F.avg("age_ms")).alias("freshness_ms")
    )


def benchmark_report(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """One report row: successful request count and latency, and freshness over their observations."""
    ok = successful_requests(requests)
    latency = ok.groupBy().agg(
        F.count(F.lit(1)).alias("num_requests"),
        _zero(F.avg("duration_ms")).alias("api_response_avg_ms"),
        _zero(F.min("duration_ms")).alias("api_response_min_ms"),
        _zero(F.max("duration_ms")).alias("api_response_max_ms"),
        F.lit(0).alias("_k"),
    )
    ages = observation_ages(observations.join(ok.select("request_id"), "request_id", "left_semi"))
    fresh = ages.groupBy().agg(_zero(F.avg("age_ms")).alias("end_to_end_freshness_avg_ms"), F.lit(0).alias("_k"))
    return latency.join(fresh, "_k").drop("_k")
