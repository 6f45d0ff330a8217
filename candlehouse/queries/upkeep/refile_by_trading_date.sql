SELECT window_end, open, high, low, close, candle,
    coalesce(year(ends_at + INTERVAL 9 HOUR), year)::INT AS year,
    coalesce(month(ends_at + INTERVAL 9 HOUR), month)::INT AS month,
    coalesce(day(ends_at + INTERVAL 9 HOUR), day)::INT AS day,
    nullif(stock_code, '') AS stock_code
FROM checked_rows
