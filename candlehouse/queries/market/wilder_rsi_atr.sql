WITH RECURSIVE moves AS (
    SELECT stock_code, bar_end, row_number() OVER history AS position, lag(close) OVER history AS before,
        greatest(close - before, 0) AS up, greatest(before - close, 0) AS down,
        greatest(high, before) - least(low, before) AS true_range
    FROM bars
    WINDOW history AS (PARTITION BY stock_code ORDER BY bar_end)
), smoothed AS (
    SELECT stock_code, max(bar_end) AS bar_end, max(position) AS position,
        avg(up) AS gain, avg(down) AS loss, avg(true_range) AS atr
    FROM moves
    WHERE position BETWEEN 2 AND 15
    GROUP BY stock_code
    HAVING count(*) = 14
    UNION ALL
    SELECT next.stock_code, next.bar_end, next.position,
        (13 * gain + up) / 14, (13 * loss + down) / 14, (13 * atr + true_range) / 14
    FROM smoothed
    JOIN moves AS next ON next.stock_code = smoothed.stock_code AND next.position = smoothed.position + 1
)
SELECT stock_code, bar_end, 100 * gain / nullif(gain + loss, 0) AS rsi, atr FROM smoothed
