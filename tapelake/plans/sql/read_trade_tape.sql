-- Trade file rows tagged with the symbol from the file name.
SELECT split_part(file_name, '-', 1) AS symbol, trade_id, price, quantity, quote_quantity,
       trade_time, is_buyer_maker, is_best_match
FROM trade_tape
