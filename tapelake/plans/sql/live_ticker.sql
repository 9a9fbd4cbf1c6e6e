-- Newest live trade per watched symbol, placeholders without trades.
WITH u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn FROM speed_log
    ) WHERE rn = 1
),
live AS (SELECT * FROM u WHERE ttl > 1783123200),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rk FROM live),
lt AS (SELECT symbol, price, volume_usd, quantity, updated_at FROM r WHERE rk = 1),
dev AS (
    SELECT lt.symbol, lt.price, coalesce(d.vwap, lt.price) AS vwap,
           CASE WHEN coalesce(d.vwap, lt.price) = 0 THEN NULL
                ELSE abs(lt.price - coalesce(d.vwap, lt.price)) / coalesce(d.vwap, lt.price) END AS deviation
    FROM lt LEFT JOIN baseline_defaults d ON lt.symbol = d.symbol
)
SELECT w.symbol, w.position,
       CASE WHEN lt.symbol IS NULL THEN 0.0 ELSE lt.price END AS price,
       CASE WHEN lt.symbol IS NULL THEN 0.0 ELSE lt.quantity END AS quantity,
       CASE WHEN lt.symbol IS NULL THEN 0.0 ELSE CAST(round(CAST(lt.volume_usd AS DECIMAL(38,10)), 2) AS DOUBLE) END AS volume_usd,
       CASE WHEN lt.symbol IS NULL THEN 'N/A' ELSE strftime(timezone('UTC', lt.updated_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS timestamp
FROM watchlist w LEFT JOIN lt ON w.symbol = lt.symbol
