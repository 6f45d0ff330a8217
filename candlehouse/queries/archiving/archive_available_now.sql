SELECT window_end, open, high, low, close, candle, year, month, day, stock_code
FROM feed_rows
