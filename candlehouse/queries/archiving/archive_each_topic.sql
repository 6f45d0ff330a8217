WITH logged AS (
    SELECT topic, count(*) AS messages FROM candle_log GROUP BY topic
), filed AS (
    SELECT topic, count(*) AS archive_rows, count(DISTINCT (starts_at::DATE, nullif(stock_code, ''))) AS archive_folders
    FROM well_formed
    GROUP BY topic
)
SELECT topic, coalesce(messages, 0) AS messages, archive_rows IS NOT NULL AS written,
    coalesce(archive_rows, 0) AS archive_rows, coalesce(archive_folders, 0) AS archive_folders
FROM (SELECT topic FROM candle_log UNION SELECT topic FROM partition_marks)
LEFT JOIN logged USING (topic)
LEFT JOIN filed USING (topic)
