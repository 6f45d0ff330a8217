SELECT topic, partition, "offset", millis AS timestamp,
    window_start, window_end, stock_code, open, high, low, close, candle
FROM well_formed
WHERE topic = 'candles' AND partition IN (0, 3, 6)
