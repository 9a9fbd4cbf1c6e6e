-- Every trade row, NULL cells and repeats included.
SELECT count(*) AS trades FROM trade_tape
