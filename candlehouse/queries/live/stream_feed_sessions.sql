WITH steps AS (
    SELECT stock_code, timestamp,
        epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY stock_code ORDER BY timestamp) AS pause
    FROM well_formed
    WHERE topic = 'candles' AND stock_code IS NOT NULL AND timestamptype <> -1
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 900000000) OVER (PARTITION BY stock_code ORDER BY timestamp) AS session FROM steps
)
SELECT stock_code, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS messages
FROM numbered
GROUP BY stock_code, session
