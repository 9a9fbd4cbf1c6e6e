-- Trades with UTC event time, calendar keys and value.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
)
SELECT symbol, trade_id, price, quantity, ts, CAST(ts AS DATE) AS trade_date, trade_month,
       date_trunc('hour', ts) AS hour, trade_value
FROM t
