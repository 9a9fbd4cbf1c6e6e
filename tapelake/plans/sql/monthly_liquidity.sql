-- Trade count and value statistics per symbol and month.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
)
SELECT symbol, trade_month, count(*) AS number_of_trades, sum(trade_value) AS total_trade_value,
       avg(trade_value) AS average_trade_value, max(trade_value) AS largest_trade_value
FROM t GROUP BY symbol, trade_month
