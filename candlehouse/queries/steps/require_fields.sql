SELECT topic, partition, "offset", value
FROM classified
WHERE topic = 'candles' AND (reject_reason IS NULL OR reject_reason = 'type_mismatch')
