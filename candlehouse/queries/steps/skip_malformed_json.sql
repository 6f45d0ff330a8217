SELECT topic, partition, "offset", value
FROM classified
WHERE topic = 'candles' AND keys IS NOT NULL
