-- Per file: NULL cells, zero quantities, repeated lines, trades outside the file's month.
WITH d AS (
    SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trade_tape) GROUP BY file_name
)
SELECT f.file_name, count(*) AS rows,
       count(*) FILTER (WHERE trade_id IS NULL) AS null_trade_id,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       count(*) FILTER (WHERE trade_time IS NULL) AS null_time,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE trade_time IS NOT NULL
                        AND strftime(make_timestamp(trade_time), '%Y-%m') IS DISTINCT FROM regexp_extract(f.file_name, 'trades-(\d{4}-\d{2})', 1)) AS outside_month
FROM trade_tape f JOIN d ON f.file_name = d.file_name
GROUP BY f.file_name
