-- DuckDB has no CP949 codec. The only Korean text in the feed's fields is the code's key and the label's
-- word for "minute", so their bytes are replaced, and a message with any other such bytes stays rejected.
WITH recoded AS (
    SELECT topic, partition, "offset", reject_reason,
        coalesce(text, try(decode(unhex(
            replace(replace(hex(value), 'C1BEB8F1C4DAB5E5', hex('종목코드')), 'BAD022', hex('분"'))
        )))) AS repaired
    FROM classified
    WHERE topic = 'candles' AND reject_reason IS NOT NULL
), objects AS (
    SELECT *, regexp_replace(repaired, '^\x{FEFF}', '') AS unmarked,
        CASE WHEN try(json_type(unmarked)) = 'OBJECT' THEN unmarked END AS payload
    FROM recoded
), entries AS (
    SELECT *, list_reverse(json_keys(payload)) AS keys, list_reverse(json_extract(payload, '$.*')) AS items
    FROM objects
), picked AS (
    SELECT *,
        items[list_position(keys, 'window')] AS bounds,
        items[coalesce(list_position(keys, '종목코드'), list_position(keys, 'stock_code'))] AS code,
        items[list_position(keys, 'candle')] AS label,
        [items[list_position(keys, name)] FOR name IN ['open', 'high', 'low', 'close']] AS prices
    FROM entries
)
SELECT topic, partition, "offset", reject_reason,
    bounds ->> 'start' AS window_start, bounds ->> 'end' AS window_end, code ->> '$' AS stock_code,
    try_cast(prices[1] ->> '$' AS DOUBLE) AS open, try_cast(prices[2] ->> '$' AS DOUBLE) AS high,
    try_cast(prices[3] ->> '$' AS DOUBLE) AS low, try_cast(prices[4] ->> '$' AS DOUBLE) AS close,
    label ->> '$' AS candle
FROM picked
WHERE list_has_all(keys, ['window', 'open', 'high', 'low', 'close', 'candle'])
    AND list_has_any(keys, ['종목코드', 'stock_code'])
    AND list_has_all(json_keys(bounds), ['start', 'end'])
    AND list_bool_and([
        json_type(price) NOT IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
            OR regexp_full_match(price::VARCHAR, '"[0-9]+(\.[0-9]+)?"')
        FOR price IN prices
    ])
