WITH troughs AS (
    SELECT stock_code, bar_end AS trough_end, peak, 1 - close / peak AS drawdown
    FROM (SELECT *, max(close) OVER (PARTITION BY stock_code ORDER BY bar_end) AS peak FROM bars)
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY close / peak, bar_end) = 1
)
SELECT stock_code, drawdown, min(bar_end) FILTER (close = peak) AS peak_end, trough_end,
    min(bar_end) FILTER (bar_end > trough_end AND close >= peak) AS recovered_end
FROM troughs
JOIN bars USING (stock_code)
GROUP BY ALL
