-- Latency of successful requests and freshness of their ticker rows.
WITH s AS (SELECT DISTINCT request_id, duration_ms FROM api_requests WHERE ok AND duration_ms IS NOT NULL),
a AS (
    SELECT (epoch_us(observed_at) - epoch_us(try_cast(timestamp AS TIMESTAMPTZ))) / 1000.0 AS age_ms
    FROM ticker_observations
    WHERE request_id IN (SELECT request_id FROM s)
      AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})')
)
SELECT (SELECT count(*) FROM s) AS num_requests,
       coalesce((SELECT CAST(round(CAST(avg(duration_ms) AS DECIMAL(38,10)), 2) AS DOUBLE) FROM s), 0.0) AS api_response_avg_ms,
       coalesce((SELECT CAST(round(CAST(min(duration_ms) AS DECIMAL(38,10)), 2) AS DOUBLE) FROM s), 0.0) AS api_response_min_ms,
       coalesce((SELECT CAST(round(CAST(max(duration_ms) AS DECIMAL(38,10)), 2) AS DOUBLE) FROM s), 0.0) AS api_response_max_ms,
       coalesce((SELECT CAST(round(CAST(avg(age_ms) AS DECIMAL(38,10)), 2) AS DOUBLE) FROM a WHERE age_ms >= 0), 0.0) AS end_to_end_freshness_avg_ms
