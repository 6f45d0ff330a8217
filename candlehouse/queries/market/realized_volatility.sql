SELECT stock_code, trade_date, count(*) AS bars, sqrt(sum(step ** 2)) AS realized,
    sqrt(sum(ln(high / low) ** 2) / (4 * ln(2))) AS parkinson
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY stock_code, trade_date ORDER BY bar_end)) AS step FROM bars
)
GROUP BY ALL
