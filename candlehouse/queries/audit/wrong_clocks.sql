SELECT topic, partition, (ends_at + INTERVAL 9 HOUR)::DATE AS trade_date,
    ((epoch_ms(starts_at) - millis + 1800000) // 3600000)::INT AS hours_slow,
    count(*) AS messages, min("offset") AS first_offset
FROM well_formed
WHERE timestamptype <> -1 AND ends_at IS NOT NULL AND epoch_ms(starts_at) - millis >= 1800000
GROUP BY ALL
