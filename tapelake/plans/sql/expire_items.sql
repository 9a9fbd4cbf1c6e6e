-- Items live at 2026-07-04 00:00 UTC.
SELECT seq, symbol, timestamp, price, quantity, volume_usd, updated_at, ttl, trade_id FROM speed_log WHERE ttl > 1783123200
