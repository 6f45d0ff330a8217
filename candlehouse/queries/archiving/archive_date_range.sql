WITH added AS (
    SELECT window_end, open, high, low, close, candle, year, month, day, stock_code
    FROM feed_rows
    WHERE make_date(year, month, day) BETWEEN DATE '2024-12-30' AND DATE '2025-01-03'
)
SELECT * FROM added
UNION ALL
SELECT * FROM stored_rows
WHERE NOT coalesce(try(make_date(year, month, day)) BETWEEN DATE '2024-12-30' AND DATE '2025-01-03', false)
    OR NOT EXISTS (SELECT 1 FROM added)
