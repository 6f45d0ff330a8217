SELECT year, month, day, nullif(stock_code, '') AS stock_code,
    count(*) AS row_count,
    count(DISTINCT (window_end, open, high, low, close, candle)) AS distinct_rows,
    count(*) FILTER (sound) AS sound_rows,
    (min(ends_at) FILTER (sound)) AT TIME ZONE 'UTC' AS first_end,
    (max(ends_at) FILTER (sound)) AT TIME ZONE 'UTC' AS last_end,
    min(low) FILTER (sound) AS min_low,
    max(high) FILTER (sound) AS max_high
FROM checked_rows
GROUP BY ALL
