SELECT topic, partition, "offset", epoch_ms(timestamp) AS timestamp
FROM candle_log
WHERE topic = 'candles'
