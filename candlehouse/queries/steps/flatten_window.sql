SELECT topic, partition, "offset", window_start, window_end
FROM well_formed
WHERE topic = 'candles'
