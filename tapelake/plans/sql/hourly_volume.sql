-- Value and count per symbol and UTC hour.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
)
SELECT symbol, date_trunc('hour', ts) AS hour, sum(trade_value) AS hourly_volume_usd, count(*) AS hourly_trade_count
FROM t GROUP BY symbol, date_trunc('hour', ts)
