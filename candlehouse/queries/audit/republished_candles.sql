SELECT stock_code, candle, window_end, count(*) AS messages, count(DISTINCT (open, high, low, close)) AS versions,
    min(millis) AS first_ms, max(millis) AS last_ms
FROM well_formed
WHERE topic = 'candles' AND stock_code IS NOT NULL AND candle IS NOT NULL AND window_end IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
