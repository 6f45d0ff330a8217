SELECT stock_code, candle, bar_end, open, high, low, close,
    count(*) OVER (PARTITION BY stock_code, candle, bar_end) AS messages
FROM sound_messages
WHERE candle IN ('1m', '5m') AND timestamp <= bar_end + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY stock_code, candle, bar_end ORDER BY timestamp DESC, partition DESC, "offset" DESC
) = 1
