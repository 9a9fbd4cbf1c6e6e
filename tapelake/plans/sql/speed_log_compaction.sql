-- Upsert, then drop expired items.
WITH u AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn FROM speed_log
    ) WHERE rn = 1
),
live AS (SELECT * FROM u WHERE ttl > 1783123200)
SELECT seq, symbol, timestamp, price, quantity, volume_usd, updated_at, ttl, trade_id FROM live
