-- Baselines for 2026-05, defaults for symbols without trades that month.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
),
m AS (
    SELECT symbol, trade_month,
           CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(trade_value) / sum(quantity) END AS vwap,
           avg(trade_value) AS average_trade_value, sum(quantity) AS monthly_volume, max(price) AS high, min(price) AS low
    FROM t WHERE trade_month IS NOT NULL GROUP BY symbol, trade_month
),
syms AS (SELECT DISTINCT symbol FROM t UNION SELECT symbol FROM baseline_defaults),
chosen AS (SELECT * FROM m WHERE trade_month = '2026-05')
SELECT s.symbol, c.symbol IS NOT NULL AS has_history,
       coalesce(c.vwap, d.vwap) AS vwap, coalesce(c.average_trade_value, d.average_trade_value) AS average_trade_value,
       coalesce(c.monthly_volume, d.monthly_volume) AS monthly_volume, coalesce(c.high, d.high) AS high,
       coalesce(c.low, d.low) AS low
FROM syms s LEFT JOIN chosen c ON s.symbol = c.symbol LEFT JOIN baseline_defaults d ON s.symbol = d.symbol
