-- Trades of watched symbols (exact text match).
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
)
SELECT symbol, trade_id, ts, price, quantity, trade_value
FROM t WHERE symbol IN (SELECT symbol FROM watchlist)
