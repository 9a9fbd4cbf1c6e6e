-- Response time per minute against the messages that arrived in it.
WITH ok AS (SELECT DISTINCT request_id, started_at, duration_ms FROM api_requests WHERE ok AND duration_ms IS NOT NULL),
r AS (SELECT date_trunc('minute', started_at) AS minute, count(*) AS requests, avg(duration_ms) AS mean_ms FROM ok GROUP BY 1),
m AS (SELECT date_trunc('minute', arrival_time) AS minute, count(*) AS n FROM feed_messages GROUP BY 1)
SELECT r.minute, requests, mean_ms, coalesce(n, 0) AS messages, coalesce(n, 0) / 60.0 AS records_per_second
FROM r LEFT JOIN m ON r.minute = m.minute
