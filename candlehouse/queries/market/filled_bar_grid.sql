WITH slots AS (
    SELECT trade_date, unnest(generate_series(opens_at + INTERVAL 5 MINUTE, closes_at, INTERVAL 5 MINUTE)) AS bar_end
    FROM trading_days
), expected AS (
    SELECT stock_code, trade_date, bar_end
    FROM (SELECT stock_code, min(bar_end) AS first_end, max(bar_end) AS last_end FROM bars GROUP BY ALL)
    JOIN slots ON bar_end BETWEEN first_end AND last_end
)
SELECT slot.stock_code, slot.trade_date, slot.bar_end,
    if(bar.bar_end = slot.bar_end, open, close) AS open,
    if(bar.bar_end = slot.bar_end, high, close) AS high,
    if(bar.bar_end = slot.bar_end, low, close) AS low,
    close, bar.bar_end < slot.bar_end AS filled
FROM expected AS slot
ASOF JOIN bars AS bar ON bar.stock_code = slot.stock_code AND bar.bar_end <= slot.bar_end
