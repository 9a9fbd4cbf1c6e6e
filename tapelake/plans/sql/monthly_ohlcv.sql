-- Open and close by event time then trade id; high, low and base volume.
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
)
SELECT * FROM ohlcv
