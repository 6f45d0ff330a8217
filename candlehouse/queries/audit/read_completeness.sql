SELECT run_at, topic, partition, high_offset AS end_offset, last_seen,
    coalesce(last_seen >= high_offset - 1, false) AS complete
FROM partition_marks
LEFT JOIN (SELECT topic, partition, max("offset") AS last_seen FROM candle_log GROUP BY ALL) USING (topic, partition)
