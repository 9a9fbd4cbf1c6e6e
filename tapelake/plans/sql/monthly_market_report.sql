-- Monthly OHLCV joined with VWAP, liquidity and volatility.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
),
o AS (
    SELECT symbol, trade_month, price, quantity,
           row_number() OVER (PARTITION BY symbol, trade_month ORDER BY trade_time ASC, trade_id ASC NULLS FIRST) AS first_rn,
           row_number() OVER (PARTITION BY symbol, trade_month ORDER BY trade_time DESC, trade_id DESC NULLS LAST) AS last_rn
    FROM t WHERE trade_time IS NOT NULL
),
ohlcv AS (
    SELECT symbol, trade_month,
           max(CASE WHEN first_rn = 1 THEN price END) AS open, max(price) AS high, min(price) AS low,
           max(CASE WHEN last_rn = 1 THEN price END) AS close, sum(quantity) AS volume
    FROM o GROUP BY symbol, trade_month
),
s AS (
    SELECT symbol, trade_month,
           CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(trade_value) / sum(quantity) END AS vwap,
           count(*) AS trades, sum(trade_value) AS total_value, avg(trade_value) AS mean_value,
           max(trade_value) AS largest, stddev_samp(price) AS price_stddev, var_samp(price) AS price_variance,
           stddev_samp(trade_value) AS value_stddev
    FROM t WHERE trade_month IS NOT NULL GROUP BY symbol, trade_month
)
SELECT ohlcv.symbol, ohlcv.trade_month, open, high, low, close, volume, vwap, trades, total_value,
       mean_value, largest, price_stddev, price_variance, value_stddev
FROM ohlcv JOIN s ON ohlcv.symbol = s.symbol AND ohlcv.trade_month = s.trade_month
