-- Rows missing a required cell, with the first missing one.
SELECT *, CASE WHEN trade_id IS NULL THEN 'missing_trade_id' WHEN price IS NULL THEN 'missing_price'
               WHEN quantity IS NULL THEN 'missing_quantity' ELSE 'missing_trade_time' END AS reason
FROM trade_tape
WHERE trade_id IS NULL OR price IS NULL OR quantity IS NULL OR trade_time IS NULL
