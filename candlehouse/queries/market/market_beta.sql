SELECT stock_code, count(*) AS bars,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) ** 2 END AS r_squared
FROM (
    SELECT stock_code, ln(close / open) AS own, avg(ln(close / open)) OVER (PARTITION BY bar_end) AS market FROM bars
)
GROUP BY stock_code
HAVING count(*) >= 30
