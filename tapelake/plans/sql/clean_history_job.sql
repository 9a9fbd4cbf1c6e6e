-- Trades whose usable rows all say the same, with their copies and files.
SELECT split_part(file_name, '-', 1) AS symbol, trade_id, min(trade_time) AS trade_time, min(price) AS price,
       min(quantity) AS quantity, count(*) AS copies, count(DISTINCT file_name) AS files
FROM trade_tape
WHERE trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT (trade_time, price, quantity)) = 1
