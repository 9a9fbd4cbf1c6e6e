-- The ten busiest symbol-hours across symbols.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
),
h AS (
    SELECT symbol, date_trunc('hour', ts) AS hour, sum(trade_value) AS hourly_volume_usd, count(*) AS hourly_trade_count
    FROM t GROUP BY symbol, date_trunc('hour', ts)
)
SELECT CAST(row_number() OVER (ORDER BY hourly_volume_usd DESC NULLS LAST, symbol ASC, hour ASC NULLS LAST) AS INTEGER) AS rank,
       symbol, hour, hourly_volume_usd, hourly_trade_count
FROM h
ORDER BY rank
LIMIT 10
