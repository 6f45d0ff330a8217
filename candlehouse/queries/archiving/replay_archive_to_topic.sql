-- All columns but the message itself, whose spelling is free.
SELECT encode(stock_code) AS key,
    row_number() OVER (PARTITION BY stock_code ORDER BY ends_at, candle) - 1 AS sequence,
    strftime(ends_at - to_minutes(candle[1]::INT), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
    strftime(ends_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end,
    stock_code, open, high, low, close, candle
FROM (
    SELECT *
    FROM checked_rows
    WHERE sound AND candle IN ('1m', '5m')
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, candle, ends_at ORDER BY high DESC, low, close DESC, open DESC
    ) = 1
)
