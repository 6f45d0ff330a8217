SELECT window_end, open, high, low, close, candle, year, month, day, stock_code
FROM feed_rows
QUALIFY NOT coalesce(stock_code <> '' AND candle <> '' AND window_end <> '', false)
    OR row_number() OVER (
        PARTITION BY stock_code, candle, window_end ORDER BY timestamp DESC, partition DESC, "offset" DESC
    ) = 1
