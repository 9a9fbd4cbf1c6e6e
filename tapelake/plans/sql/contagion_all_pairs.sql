-- Stress score for every unordered pair of watched symbols.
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
),
p AS (
    SELECT x.label || ' <-> ' || y.label AS pair, x.symbol AS symbol_a, y.symbol AS symbol_b
    FROM watchlist x JOIN watchlist y ON x.position < y.position
),
s AS (
    SELECT p.pair, p.symbol_a, p.symbol_b, CASE WHEN a.symbol IS NULL OR b.symbol IS NULL THEN 0.5
                ELSE CAST(round(CAST(least(0.99, greatest(0.15, 0.35 + 15 * (a.deviation + b.deviation))) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS correlation
    FROM p LEFT JOIN dev a ON p.symbol_a = a.symbol LEFT JOIN dev b ON p.symbol_b = b.symbol
)
SELECT pair, symbol_a, symbol_b, correlation, CASE WHEN correlation >= 0.8 THEN 'High' WHEN correlation >= 0.5 THEN 'Medium' ELSE 'Low' END AS status,
       CASE WHEN correlation >= 0.8 THEN 'red' WHEN correlation >= 0.5 THEN 'yellow' ELSE 'green' END AS badge FROM s
