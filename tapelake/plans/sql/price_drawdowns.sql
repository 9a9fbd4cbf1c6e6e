-- Deepest fall from the running peak; the first trade with it, its peak and the way back.
WITH t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, trade_time, price,
           row_number() OVER (PARTITION BY split_part(file_name, '-', 1) ORDER BY trade_time, trade_id NULLS FIRST, price) AS nth
    FROM trade_tape WHERE trade_time IS NOT NULL AND isfinite(price) AND price > 0
),
peaks AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY nth ROWS UNBOUNDED PRECEDING) AS peak FROM t
),
worst AS (
    SELECT *, (peak - price) / peak AS fall FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY (peak - price) / peak DESC, nth) = 1
)
SELECT w.symbol, any_value(w.fall) AS drawdown,
       any_value(CASE WHEN w.fall > 0 THEN w.peak END) AS peak_price,
       min(CASE WHEN w.fall > 0 AND t.price = w.peak THEN t.trade_time END) AS peak_time,
       any_value(CASE WHEN w.fall > 0 THEN w.price END) AS trough_price,
       any_value(CASE WHEN w.fall > 0 THEN w.trade_time END) AS trough_time,
       min(CASE WHEN w.fall > 0 AND t.nth > w.nth AND t.price >= w.peak THEN t.trade_time END) AS recovered_time
FROM worst w JOIN t USING (symbol) GROUP BY w.symbol
