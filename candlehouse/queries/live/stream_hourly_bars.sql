SELECT stock_code, to_timestamp(ceil(epoch_ms(bar_end) / 3600000) * 3600) AS hour_end,
    arg_min(open, bar_end) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_end) AS close,
    count(*) AS minutes
FROM (
    SELECT * FROM sound_messages
    WHERE candle = '1m'
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, bar_end ORDER BY timestamp DESC, partition DESC, "offset" DESC
    ) = 1
)
GROUP BY ALL
