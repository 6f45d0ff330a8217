SELECT topic, partition, "offset", stock_code, candle, window_end,
    (ends_at + INTERVAL 9 HOUR)::DATE AS trade_date,
    millis - epoch_ms(trade_date + INTERVAL 13 HOUR) AS late_ms
FROM well_formed
WHERE topic = 'candles' AND late_ms > 0
