-- Latest live price against the baseline VWAP per watched symbol.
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
SELECT symbol, price, vwap, deviation FROM dev WHERE symbol IN (SELECT symbol FROM watchlist)
