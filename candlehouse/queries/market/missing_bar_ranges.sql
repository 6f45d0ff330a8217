WITH slots AS (
    SELECT trade_date, unnest(generate_series(opens_at + INTERVAL 5 MINUTE, closes_at, INTERVAL 5 MINUTE)) AS bar_end
    FROM trading_days
), expected AS (
    SELECT stock_code, trade_date, bar_end
    FROM (SELECT stock_code, min(bar_end) AS first_end, max(bar_end) AS last_end FROM bars GROUP BY ALL)
    JOIN slots ON bar_end BETWEEN first_end AND last_end
), missing AS (
    SELECT *, epoch_us(bar_end) - 300000000 * row_number() OVER (
        PARTITION BY stock_code, trade_date ORDER BY bar_end
    ) AS run
    FROM expected
    ANTI JOIN bars USING (stock_code, bar_end)
)
SELECT stock_code, trade_date, min(bar_end) AS first_missing, max(bar_end) AS last_missing, count(*) AS slots
FROM missing
GROUP BY stock_code, trade_date, run
