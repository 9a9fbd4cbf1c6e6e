-- Five-minute windows starting every minute over upserted items.
WITH u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn FROM speed_log
    ) WHERE rn = 1
),
live AS (SELECT * FROM u WHERE ttl > 1783123200),
w AS (
    SELECT u.symbol, u.volume_usd, u.quantity,
           make_timestamp(((u.timestamp // 60000) - k) * 60000000) AS window_start
    FROM u, range(0, 5) AS r(k)
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS trades,
       sum(volume_usd) AS total_value, sum(volume_usd) / count(*) AS mean_value,
       CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(volume_usd) / sum(quantity) END AS vwap
FROM w GROUP BY symbol, window_start
