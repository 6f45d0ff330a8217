SELECT topic, field,
    CASE json_type(items[list_position(keys, field)])
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS json_type,
    count(*) AS messages, min(epoch_ms(timestamp)) AS first_seen_ms, max(epoch_ms(timestamp)) AS last_seen_ms
FROM (SELECT topic, timestamp, keys, items, unnest(list_distinct(keys)) AS field FROM classified)
GROUP BY ALL
