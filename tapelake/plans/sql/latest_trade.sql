-- Newest live item per symbol by event time.
WITH u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn FROM speed_log
    ) WHERE rn = 1
),
live AS (SELECT * FROM u WHERE ttl > 1783123200),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rk FROM live)
SELECT symbol, timestamp, price, quantity, volume_usd, updated_at, seq FROM r WHERE rk = 1
