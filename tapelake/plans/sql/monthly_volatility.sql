-- Sample spread of price levels and of trade value per symbol and month.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
)
SELECT symbol, trade_month, stddev_samp(price) AS price_stddev, var_samp(price) AS price_variance,
       avg(trade_value) AS avg_trade_value, stddev_samp(trade_value) AS trade_value_stddev
FROM t GROUP BY symbol, trade_month
