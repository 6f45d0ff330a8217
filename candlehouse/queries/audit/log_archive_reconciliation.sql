WITH logged AS (
    SELECT window_end, open, high, low, close, candle, year, month, day, stock_code FROM feed_rows
), sides AS (
    SELECT *, 'both' AS side FROM (SELECT * FROM logged INTERSECT ALL SELECT * FROM stored_rows)
    UNION ALL
    SELECT *, 'log' FROM (SELECT * FROM logged EXCEPT ALL SELECT * FROM stored_rows)
    UNION ALL
    SELECT *, 'archive' FROM (SELECT * FROM stored_rows EXCEPT ALL SELECT * FROM logged)
)
SELECT year, month, day, stock_code, count(*) FILTER (side = 'both') AS matched,
    count(*) FILTER (side = 'log') AS only_in_log, count(*) FILTER (side = 'archive') AS only_in_archive
FROM sides
GROUP BY ALL
