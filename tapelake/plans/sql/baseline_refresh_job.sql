-- Baselines from each symbol's latest month, defaults filling gaps.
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
latest AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_month DESC) = 1)
SELECT s.symbol, l.trade_month AS baseline_month,
       coalesce(l.vwap, d.vwap) AS vwap, coalesce(l.average_trade_value, d.average_trade_value) AS average_trade_value,
       coalesce(l.monthly_volume, d.monthly_volume) AS monthly_volume, coalesce(l.high, d.high) AS high,
       coalesce(l.low, d.low) AS low
FROM syms s LEFT JOIN latest l ON s.symbol = l.symbol LEFT JOIN baseline_defaults d ON s.symbol = d.symbol
