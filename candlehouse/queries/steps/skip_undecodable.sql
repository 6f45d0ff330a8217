SELECT topic, partition, "offset", value
FROM candle_log
WHERE topic = 'candles' AND try(decode(value)) IS NOT NULL
