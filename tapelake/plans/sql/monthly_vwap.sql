-- Value over quantity per symbol and month.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
)
SELECT symbol, trade_month,
       CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(trade_value) / sum(quantity) END AS vwap
FROM t GROUP BY symbol, trade_month
