SELECT window_end, open, high, low, close, candle, year, month, day, stock_code
FROM feed_rows
UNION ALL
SELECT old.*
FROM stored_rows AS old
ANTI JOIN (SELECT * FROM feed_rows) AS new
    ON old.year IS NOT DISTINCT FROM new.year AND old.month IS NOT DISTINCT FROM new.month
    AND old.day IS NOT DISTINCT FROM new.day AND old.stock_code IS NOT DISTINCT FROM new.stock_code
