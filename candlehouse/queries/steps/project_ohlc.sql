SELECT topic, partition, "offset", open, high, low, close, candle
FROM well_formed
WHERE topic = 'candles'
