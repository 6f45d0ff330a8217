SELECT trade_date, candle, len(delays) AS messages, delays[1] AS min_ms,
    delays[(50 * len(delays) + 99) // 100] AS p50_ms,
    delays[(95 * len(delays) + 99) // 100] AS p95_ms,
    delays[(99 * len(delays) + 99) // 100] AS p99_ms,
    delays[-1] AS max_ms
FROM (
    SELECT (ends_at + INTERVAL 9 HOUR)::DATE AS trade_date, candle,
        list_sort(list(millis - epoch_ms(ends_at))) AS delays
    FROM well_formed
    WHERE topic = 'candles' AND ends_at IS NOT NULL AND candle IS NOT NULL AND timestamptype <> -1
    GROUP BY ALL
)
