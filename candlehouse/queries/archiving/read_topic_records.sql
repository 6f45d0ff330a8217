SELECT topic, partition, "offset", millis AS timestamp,
    window_start, window_end, stock_code, open, high, low, close, candle
FROM well_formed
JOIN partition_marks USING (topic, partition)
WHERE topic = 'candles' AND "offset" >= low_offset AND "offset" < high_offset
    AND run_at = (SELECT max(run_at) FROM partition_marks WHERE topic = 'candles')
