-- The archive row of each decoded record, with the record's position.
SELECT window_end, open, high, low, close, candle,
    year(starts_at)::INT AS year, month(starts_at)::INT AS month, day(starts_at)::INT AS day,
    nullif(stock_code, '') AS stock_code,
    topic, partition, "offset", timestamp
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(window_start, '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}[Zz]')
            THEN try_cast(rtrim(upper(window_start), 'Z') AS TIMESTAMP) END AS starts_at
    FROM candle_records
)
