SELECT topic, partition, "offset", reject_reason, octet_length(value) AS value_bytes
FROM classified
WHERE reject_reason IS NOT NULL
