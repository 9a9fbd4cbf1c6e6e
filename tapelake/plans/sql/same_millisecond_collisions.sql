-- Keys written by several distinct writes, per symbol.
SELECT symbol, count(*) AS collided_keys, CAST(sum(n - 1) AS BIGINT) AS replaced_items FROM (
    SELECT symbol, timestamp, count(DISTINCT seq) AS n FROM speed_log GROUP BY symbol, timestamp HAVING count(DISTINCT seq) >= 2
) GROUP BY symbol
