-- The accepted messages, with their window bounds as UTC times where those can be read.
SELECT * EXCLUDE (key, value, text, keys, items, reject_reason),
    epoch_ms(timestamp) AS millis,
    CASE WHEN regexp_full_match(window_start, '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}[Zz]')
        THEN try_cast(rtrim(upper(window_start), 'Z') AS TIMESTAMP) END AS starts_at,
    CASE WHEN regexp_full_match(window_end, '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}[Zz]')
        THEN try_cast(rtrim(upper(window_end), 'Z') AS TIMESTAMP) END AS ends_at
FROM classified
WHERE reject_reason IS NULL
