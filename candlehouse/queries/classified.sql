-- Every message with its fault, if any, and its fields. Of a repeated key the last one counts.
WITH texts AS (
    SELECT *, try(decode(value)) AS text FROM candle_log
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload FROM texts
), entries AS (
    SELECT *, list_reverse(json_keys(payload)) AS keys, list_reverse(json_extract(payload, '$.*')) AS items
    FROM objects
), picked AS (
    SELECT *,
        items[list_position(keys, 'window')] AS bounds,
        items[list_position(keys, '종목코드')] AS code,
        items[list_position(keys, 'candle')] AS label,
        [items[list_position(keys, name)] FOR name IN ['open', 'high', 'low', 'close']] AS prices
    FROM entries
)
SELECT topic, partition, "offset", timestamp, timestamptype, key, value, text, keys, items,
    CASE
        WHEN value IS NULL THEN 'tombstone'
        WHEN text IS NULL THEN 'invalid_utf8'
        WHEN payload IS NULL THEN 'malformed_json'
        WHEN NOT list_has_all(keys, ['window', '종목코드', 'open', 'high', 'low', 'close', 'candle'])
            OR NOT list_has_all(json_keys(bounds), ['start', 'end']) THEN 'missing_field'
        WHEN list_has_any([json_type(price) FOR price IN prices], ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
            THEN 'type_mismatch'
    END AS reject_reason,
    bounds ->> 'start' AS window_start,
    bounds ->> 'end' AS window_end,
    code ->> '$' AS stock_code,
    try_cast(prices[1] ->> '$' AS DOUBLE) AS open,
    try_cast(prices[2] ->> '$' AS DOUBLE) AS high,
    try_cast(prices[3] ->> '$' AS DOUBLE) AS low,
    try_cast(prices[4] ->> '$' AS DOUBLE) AS close,
    label ->> '$' AS candle
FROM picked
