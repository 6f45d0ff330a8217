SELECT stock_code, bar_end, close,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS middle,
    middle + 2 * stddev_pop(close) OVER recent AS upper,
    middle - 2 * stddev_pop(close) OVER recent AS lower
FROM bars
WINDOW recent AS (PARTITION BY stock_code ORDER BY bar_end ROWS 19 PRECEDING)
