SELECT sector, bar_end, count(*) AS stocks,
    count(*) FILTER (close > open) AS advancers, count(*) FILTER (close < open) AS decliners,
    100 * product(avg(close / open)) OVER (PARTITION BY sector ORDER BY bar_end) AS index_level
FROM bars
JOIN stock_listings USING (stock_code)
WHERE sector IS NOT NULL
    AND (listed_on IS NULL OR trade_date >= listed_on) AND (delisted_on IS NULL OR trade_date < delisted_on)
GROUP BY sector, bar_end
