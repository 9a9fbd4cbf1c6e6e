-- Ten largest trades by value per symbol.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, trade_time,
           make_timestamp(trade_time) AS ts,
           strftime(make_timestamp(trade_time), '%Y-%m') AS trade_month,
           price * quantity AS trade_value
    FROM trade_tape
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_value DESC NULLS LAST, trade_id ASC NULLS FIRST) AS rn
    FROM t
)
SELECT symbol, CAST(rn AS INTEGER) AS rank, trade_id, price, quantity, trade_value,
       make_timestamp(CAST(floor(trade_time / 1000000.0) AS BIGINT) * 1000000) AS timestamp
FROM r WHERE rn <= 10
