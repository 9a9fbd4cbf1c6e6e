-- Recent mean trade value against the baseline average, per watched symbol.
WITH u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn FROM speed_log
    ) WHERE rn = 1
),
live AS (SELECT * FROM u WHERE ttl > 1783123200),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rk FROM live),
m AS (SELECT symbol, avg(volume_usd) AS mean_value FROM r WHERE rk <= 50 GROUP BY symbol),
j AS (
    SELECT w.symbol, m.mean_value, coalesce(d.average_trade_value, 50.0) AS baseline
    FROM watchlist w LEFT JOIN m ON w.symbol = m.symbol LEFT JOIN baseline_defaults d ON w.symbol = d.symbol
),
c AS (
    SELECT symbol, mean_value, baseline,
           CASE WHEN mean_value IS NULL THEN 0.0 WHEN baseline = 0 THEN NULL
                ELSE CAST(round(CAST(least(1.0, greatest(0.1, mean_value / baseline)) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS ratio
    FROM j
)
SELECT symbol, ratio,
       CASE WHEN mean_value IS NULL OR baseline = 0 THEN 'No Data' WHEN ratio >= 0.8 THEN 'Healthy'
            WHEN ratio >= 0.5 THEN 'Warning' ELSE 'Liquidity Crisis' END AS status,
       CASE WHEN mean_value IS NULL OR baseline = 0 THEN 'gray' WHEN ratio >= 0.8 THEN 'green'
            WHEN ratio >= 0.5 THEN 'yellow' ELSE 'red' END AS badge,
       CASE WHEN mean_value IS NULL OR baseline = 0 THEN 0.0 ELSE baseline END AS historical_baseline
FROM c
