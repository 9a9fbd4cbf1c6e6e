-- Hourly returns from the last trade before each full hour; shocks followed by shocks.
WITH names AS (SELECT DISTINCT symbol FROM watchlist),
t AS (
    SELECT split_part(file_name, '-', 1) AS symbol, make_timestamp(trade_time) AS ts, price FROM trade_tape
    WHERE trade_time < epoch_us(TIMESTAMP '2026-07-01') AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_time ORDER BY trade_id DESC NULLS LAST, price DESC) = 1
),
moments AS (
    SELECT symbol, unnest(generate_series(TIMESTAMP '2026-04-01', TIMESTAMP '2026-07-01', INTERVAL 1 HOUR)) AS moment FROM names
),
prices AS (SELECT m.symbol, m.moment, t.price FROM moments m ASOF LEFT JOIN t ON m.symbol = t.symbol AND m.moment > t.ts),
returns AS (
    SELECT symbol, moment, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY moment)) AS ret FROM prices
),
hours AS (
    SELECT symbol, moment, coalesce(abs(ret) > 3 * stddev_samp(ret) OVER (PARTITION BY symbol), false) AS shock
    FROM returns WHERE ret IS NOT NULL
),
usual AS (SELECT symbol, avg(shock::int) AS usual_share FROM hours GROUP BY symbol)
SELECT a.symbol AS source, b.symbol AS target, count(y.moment) AS shocks, count(y.moment) FILTER (y.shock) AS followed,
       CASE WHEN count(y.moment) > 0 THEN count(y.moment) FILTER (y.shock) / count(y.moment) END AS followed_share,
       any_value(u.usual_share) AS usual_share
FROM names a JOIN names b ON a.symbol <> b.symbol
LEFT JOIN hours x ON x.symbol = a.symbol AND x.shock
LEFT JOIN hours y ON y.symbol = b.symbol AND y.moment = x.moment + INTERVAL 1 HOUR
LEFT JOIN usual u ON u.symbol = b.symbol
GROUP BY a.symbol, b.symbol
