SELECT DISTINCT window_start, window_end, stock_code, open, high, low, close, candle
FROM well_formed
WHERE topic IN ('candles', 'candles_retry')
