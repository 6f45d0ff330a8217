SELECT topic, partition, "offset", try(decode(value)) AS text
FROM candle_log
WHERE topic = 'candles'
