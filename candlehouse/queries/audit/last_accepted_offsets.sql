SELECT topic, partition, last_offset,
    count(*) FILTER (last_offset IS NULL OR "offset" > last_offset) AS trailing_rejects
FROM (
    SELECT *, max("offset") FILTER (reject_reason IS NULL) OVER (PARTITION BY topic, partition) AS last_offset
    FROM classified
)
GROUP BY ALL
