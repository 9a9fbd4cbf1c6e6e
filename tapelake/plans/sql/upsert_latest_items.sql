-- One row per symbol and millisecond: largest seq, then latest write.
SELECT seq, symbol, timestamp, price, quantity, volume_usd, updated_at, ttl, trade_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn FROM speed_log
) WHERE rn = 1
