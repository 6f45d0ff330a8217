-- The archive row of each accepted message of the feed, with the message's position.
SELECT window_end, open, high, low, close, candle,
    year(starts_at)::INT AS year, month(starts_at)::INT AS month, day(starts_at)::INT AS day,
    nullif(stock_code, '') AS stock_code,
    topic, partition, "offset", timestamp
FROM well_formed
WHERE topic = 'candles'
