SELECT stock_code, candle, bar_end, open, high, low, close
FROM sound_messages
WHERE candle IN ('1m', '5m')
QUALIFY row_number() OVER (
    PARTITION BY stock_code, candle ORDER BY bar_end DESC, timestamp DESC, partition DESC, "offset" DESC
) = 1
