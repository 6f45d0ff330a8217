SELECT stock_code, minutes, slot AS bar_end, open, high, low, close, members AS bars
FROM (
    SELECT stock_code, minutes, to_timestamp(ceil(epoch_ms(bar_end) / (minutes * 60000)) * minutes * 60) AS slot,
        arg_min(open, bar_end) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_end) AS close,
        count(*) AS members
    FROM bars, unnest([15, 30, 60]) AS widths (minutes)
    GROUP BY ALL
)
