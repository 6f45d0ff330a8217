WITH runs AS (
    SELECT *, lag(high_offset) OVER (PARTITION BY topic, partition ORDER BY run_at) AS previous_high
    FROM partition_marks
    WHERE low_offset IS NOT NULL AND high_offset IS NOT NULL
)
SELECT run_at, runs.topic, runs.partition, previous_high,
    count("offset") AS retained_messages,
    count("offset") FILTER (previous_high IS NULL OR "offset" >= previous_high) AS new_messages,
    greatest(low_offset - previous_high, 0) AS expired_unread
FROM runs
LEFT JOIN candle_log AS log
    ON log.topic = runs.topic AND log.partition = runs.partition AND "offset" >= low_offset AND "offset" < high_offset
GROUP BY ALL
