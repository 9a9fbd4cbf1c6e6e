-- Bars by minute, hour and day: files before July 2026, the latest stored items from then on.
WITH market AS (
    SELECT split_part(file_name, '-', 1) AS symbol, make_timestamp(trade_time) AS ts, trade_id, price, quantity
    FROM trade_tape
    WHERE price IS NOT NULL AND quantity IS NOT NULL AND trade_time < epoch_us(TIMESTAMP '2026-07-01')
    UNION ALL
    SELECT symbol, make_timestamp(timestamp * 1000), NULL, price, quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC, updated_at DESC) AS rn
        FROM speed_log WHERE timestamp >= epoch_ms(TIMESTAMP '2026-07-01')
    ) WHERE rn = 1
),
placed AS (
    SELECT bar, symbol, date_trunc(bar, ts) AS start, price, quantity,
           row_number() OVER (PARTITION BY bar, symbol, date_trunc(bar, ts) ORDER BY ts, trade_id NULLS FIRST, price) AS nth,
           count(*) OVER (PARTITION BY bar, symbol, date_trunc(bar, ts)) AS n
    FROM market, (VALUES ('minute'), ('hour'), ('day')) AS bars(bar)
)
SELECT bar, symbol, start, max(CASE WHEN nth = 1 THEN price END) AS open, max(price) AS high, min(price) AS low,
       max(CASE WHEN nth = n THEN price END) AS close, sum(quantity) AS volume, sum(price * quantity) AS value, count(*) AS trades
FROM placed GROUP BY bar, symbol, start
