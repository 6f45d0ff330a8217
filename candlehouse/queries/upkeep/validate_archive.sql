SELECT window_end, open, high, low, close, candle, year, month, day, stock_code,
    CASE
        WHEN coalesce(stock_code, '') = '' THEN 'no_code'
        WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'no_date'
        WHEN ends_at IS NULL THEN 'bad_end'
        WHEN len([price FOR price IN [open, high, low, close] IF isfinite(price) AND price > 0]) < 4 THEN 'bad_price'
        WHEN NOT sound THEN 'bad_range'
    END AS problem
FROM checked_rows
WHERE problem IS NOT NULL
