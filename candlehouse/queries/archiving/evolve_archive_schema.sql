WITH volumes AS (
    SELECT partition, "offset", items[list_position(keys, 'volume')]::VARCHAR AS written
    FROM classified
    WHERE topic = 'candles'
)
SELECT window_end, open, high, low, close, candle, NULL::BIGINT AS volume, year, month, day, stock_code
FROM stored_rows
UNION ALL
SELECT window_end, open, high, low, close, candle,
    CASE WHEN regexp_full_match(written, '-?[0-9]+') THEN try_cast(written AS BIGINT) END,
    year, month, day, stock_code
FROM feed_rows
JOIN volumes USING (partition, "offset")
WHERE year IS NULL OR make_date(year, month, day) > DATE '2024-12-30'
