WITH closes AS (
    SELECT stock_code, ends_at AS closed_at, close AS reference_close
    FROM checked_rows
    WHERE sound AND candle = '5m'
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY ends_at DESC, close DESC) = 1
)
SELECT stock_code, trade_date, direction, reference_close, min(bar_end) AS first_end, count(*) AS messages
FROM sound_messages
JOIN closes USING (stock_code), unnest(['up', 'down']) AS directions (direction)
WHERE ends_at > closed_at AND if(direction = 'up', 10 * high >= 11 * reference_close, 10 * low <= 9 * reference_close)
GROUP BY ALL
