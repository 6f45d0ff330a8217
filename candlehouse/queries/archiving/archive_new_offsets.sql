SELECT window_end, open, high, low, close, candle, year, month, day, stock_code
FROM feed_rows
JOIN (SELECT topic, partition, max(high_offset) AS reached FROM partition_marks GROUP BY ALL) USING (topic, partition)
WHERE "offset" < reached
