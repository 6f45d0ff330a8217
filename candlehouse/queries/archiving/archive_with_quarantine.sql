WITH outcomes AS (
    SELECT reject_reason AS outcome FROM classified WHERE topic = 'candles' AND reject_reason IS NOT NULL
    UNION ALL
    SELECT if(year IS NULL, 'archived_undated', 'archived') FROM feed_rows
)
SELECT name AS outcome, count(outcomes.outcome) AS messages
FROM unnest([
    'archived', 'archived_undated', 'tombstone', 'invalid_utf8', 'malformed_json', 'missing_field', 'type_mismatch'
]) AS names (name)
LEFT JOIN outcomes ON outcomes.outcome = name
GROUP BY name
