-- Liquidity health at every hour, replaying the store from scratch for each hour.
WITH hours AS (
    SELECT h AS as_of FROM range(TIMESTAMPTZ '2026-07-01 01:00:00+00', TIMESTAMPTZ '2026-07-04 00:00:01+00', INTERVAL 1 HOUR) AS g(h)
),
seen AS (
    SELECT hours.as_of, s.* FROM hours JOIN speed_log s ON s.updated_at <= hours.as_of
),
u AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn FROM seen
    ) WHERE rn = 1 AND ttl > epoch(as_of)
),
r AS (SELECT *, row_number() OVER (PARTITION BY as_of, symbol ORDER BY timestamp DESC) AS rk FROM u),
m AS (SELECT as_of, symbol, avg(volume_usd) AS mean_value FROM r WHERE rk <= 50 GROUP BY as_of, symbol),
j AS (
    SELECT hours.as_of, w.symbol, m.mean_value, coalesce(d.average_trade_value, 50.0) AS baseline
    FROM hours JOIN watchlist w ON true
    LEFT JOIN m ON m.as_of = hours.as_of AND m.symbol = w.symbol
    LEFT JOIN baseline_defaults d ON w.symbol = d.symbol
),
c AS (
    SELECT *, CASE WHEN mean_value IS NULL THEN 0.0 WHEN baseline = 0 THEN NULL
                   ELSE CAST(round(CAST(least(1.0, greatest(0.1, mean_value / baseline)) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS ratio
    FROM j
)
SELECT as_of, symbol, ratio,
       CASE WHEN mean_value IS NULL OR baseline = 0 THEN 'No Data' WHEN ratio >= 0.8 THEN 'Healthy'
            WHEN ratio >= 0.5 THEN 'Warning' ELSE 'Liquidity Crisis' END AS status,
       CASE WHEN mean_value IS NULL OR baseline = 0 THEN 'gray' WHEN ratio >= 0.8 THEN 'green'
            WHEN ratio >= 0.5 THEN 'yellow' ELSE 'red' END AS badge,
       CASE WHEN mean_value IS NULL OR baseline = 0 THEN 0.0 ELSE baseline END AS historical_baseline
FROM c
