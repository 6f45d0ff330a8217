WITH RECURSIVE series AS (
    SELECT stock_code, bar_end, close,
        row_number() OVER (PARTITION BY stock_code ORDER BY bar_end) AS position FROM bars
), averages AS (
    SELECT stock_code, bar_end, position, close AS ema_12, close AS ema_26 FROM series WHERE position = 1
    UNION ALL
    SELECT next.stock_code, next.bar_end, next.position,
        ema_12 + 2 / 13 * (close - ema_12), ema_26 + 2 / 27 * (close - ema_26)
    FROM averages
    JOIN series AS next ON next.stock_code = averages.stock_code AND next.position = averages.position + 1
)
SELECT stock_code, bar_end, ema_12, ema_26 FROM averages
