-- The feed's messages that hold a sound candle.
SELECT *, ends_at AT TIME ZONE 'UTC' AS bar_end, (ends_at + INTERVAL 9 HOUR)::DATE AS trade_date
FROM well_formed
WHERE topic = 'candles' AND stock_code <> '' AND ends_at IS NOT NULL AND isfinite(high)
    AND 0 < low AND open BETWEEN low AND high AND close BETWEEN low AND high
