SELECT topic, partition, "offset", window_start, window_end, stock_code, open, high, low, close, candle
FROM well_formed
WHERE topic = 'candles'
