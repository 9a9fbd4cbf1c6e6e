-- Successful requests, each id once: count and rounded mean, min, max.
WITH s AS (SELECT DISTINCT request_id, duration_ms FROM api_requests WHERE ok AND duration_ms IS NOT NULL)
SELECT count(*) AS requests,
       coalesce(CAST(round(CAST(avg(duration_ms) AS DECIMAL(38,10)), 2) AS DOUBLE), 0.0) AS mean_ms,
       coalesce(CAST(round(CAST(min(duration_ms) AS DECIMAL(38,10)), 2) AS DOUBLE), 0.0) AS min_ms,
       coalesce(CAST(round(CAST(max(duration_ms) AS DECIMAL(38,10)), 2) AS DOUBLE), 0.0) AS max_ms
FROM s
