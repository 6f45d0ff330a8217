SELECT topic, partition, "offset", epoch_ms(timestamp) AS timestamp_ms, key, value
FROM candle_log
JOIN (
    SELECT * FROM partition_marks QUALIFY run_at = max(run_at) OVER (PARTITION BY topic)
) USING (topic, partition)
WHERE "offset" < high_offset
