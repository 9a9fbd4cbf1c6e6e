-- Five baseline values per watched symbol, zero when missing.
SELECT w.symbol, w.position, coalesce(d.vwap, 0.0) AS vwap, coalesce(d.average_trade_value, 0.0) AS average_trade_value,
       coalesce(d.monthly_volume, 0.0) AS monthly_volume, coalesce(d.high, 0.0) AS high, coalesce(d.low, 0.0) AS low
FROM watchlist w LEFT JOIN baseline_defaults d ON w.symbol = d.symbol
