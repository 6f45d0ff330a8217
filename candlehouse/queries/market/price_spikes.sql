SELECT *,
    CASE
        WHEN 100 * close > 105 * greatest(previous_close, next_close) THEN 'up'
        WHEN 100 * close < 95 * least(previous_close, next_close) THEN 'down'
    END AS direction
FROM (
    SELECT stock_code, bar_end, close,
        lag(close) OVER same_day AS previous_close, lead(close) OVER same_day AS next_close
    FROM bars
    WINDOW same_day AS (PARTITION BY stock_code, trade_date ORDER BY bar_end)
)
WHERE previous_close IS NOT NULL AND next_close IS NOT NULL AND direction IS NOT NULL
