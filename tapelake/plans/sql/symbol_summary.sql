-- Per-symbol totals over all months.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
)
SELECT symbol, count(*) AS total_trades, avg(price) AS average_price, min(price) AS minimum_price,
       max(price) AS maximum_price, sum(quantity) AS total_quantity, sum(trade_value) AS total_trade_value
FROM t GROUP BY symbol
