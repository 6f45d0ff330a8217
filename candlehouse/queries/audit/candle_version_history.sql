WITH changes AS (
    SELECT *
    FROM well_formed
    WHERE topic = 'candles' AND stock_code IS NOT NULL AND candle IS NOT NULL AND window_end IS NOT NULL
    QUALIFY [open, high, low, close] IS DISTINCT FROM lag([open, high, low, close]) OVER (
        PARTITION BY stock_code, candle, window_end ORDER BY timestamp, partition, "offset"
    )
)
SELECT stock_code, candle, window_end, (row_number() OVER sent)::INT AS version, open, high, low, close,
    millis AS valid_from_ms, lead(millis) OVER sent AS valid_to_ms
FROM changes
WINDOW sent AS (PARTITION BY stock_code, candle, window_end ORDER BY timestamp, partition, "offset")
