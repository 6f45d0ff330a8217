WITH nights AS (
    SELECT DISTINCT run_at FROM partition_marks WHERE topic = 'candles' ORDER BY run_at DESC LIMIT 2
)
SELECT window_end, open, high, low, close, candle, year, month, day, stock_code
FROM feed_rows
JOIN partition_marks USING (topic, partition)
JOIN nights USING (run_at)
WHERE "offset" >= low_offset AND "offset" < high_offset
QUALIFY run_at = max(run_at) OVER ()
