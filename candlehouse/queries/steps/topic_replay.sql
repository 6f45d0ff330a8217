SELECT topic, partition, "offset", epoch_ms(timestamp) AS timestamp_ms, key, value
FROM candle_log
WHERE topic = 'candles'
