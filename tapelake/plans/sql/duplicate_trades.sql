-- Trade ids seen more than once per symbol.
SELECT split_part(file_name, '-', 1) AS symbol, trade_id, count(*) AS copies, count(DISTINCT file_name) AS files,
       count(DISTINCT (price, quantity, quote_quantity, trade_time, is_buyer_maker, is_best_match)) > 1 AS differing
FROM trade_tape WHERE trade_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
