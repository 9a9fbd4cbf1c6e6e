-- Mean age of parsable ticker write times with an offset, negatives skipped.
WITH a AS (
    SELECT (epoch_us(observed_at) - epoch_us(try_cast(timestamp AS TIMESTAMPTZ))) / 1000.0 AS age_ms
    FROM ticker_observations
    WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})')
)
SELECT count(*) AS samples, coalesce(CAST(round(CAST(avg(age_ms) AS DECIMAL(38,10)), 2) AS DOUBLE), 0.0) AS freshness_ms
FROM a WHERE age_ms >= 0
