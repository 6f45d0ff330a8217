-- The archive table with each row's end time in UTC, and whether the row is sound.
SELECT *,
    coalesce(stock_code <> '' AND ends_at IS NOT NULL AND isfinite(high)
        AND 0 < low AND open BETWEEN low AND high AND close BETWEEN low AND high, false) AS sound
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(window_end, '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}[Zz]')
            THEN try_cast(rtrim(upper(window_end), 'Z') AS TIMESTAMP) END AS ends_at
    FROM candle_archive
)
