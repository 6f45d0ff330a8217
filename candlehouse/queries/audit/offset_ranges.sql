SELECT topic, partition, min("offset") AS low, max("offset") + 1 AS high, count(*) AS messages
FROM candle_log
GROUP BY ALL
