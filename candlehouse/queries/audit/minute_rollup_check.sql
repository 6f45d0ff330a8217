WITH newest AS (
    SELECT * FROM sound_messages
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, candle, bar_end ORDER BY timestamp DESC, partition DESC, "offset" DESC
    ) = 1
), rolled AS (
    SELECT stock_code, to_timestamp(ceil(epoch_ms(bar_end) / 300000) * 300) AS slot, count(*) AS minutes,
        [arg_min(open, bar_end), max(high), min(low), arg_max(close, bar_end)] AS expected
    FROM newest
    WHERE candle = '1m'
    GROUP BY ALL
), published AS (
    SELECT stock_code, bar_end AS slot, [open, high, low, close] AS actual FROM newest WHERE candle = '5m'
)
SELECT stock_code, slot AS bar_end,
    CASE WHEN actual IS NULL THEN 'no_5m' WHEN expected IS NULL THEN 'no_1m' ELSE 'differs' END AS problem,
    coalesce(minutes, 0) AS minutes
FROM rolled
FULL JOIN published USING (stock_code, slot)
WHERE expected IS DISTINCT FROM actual
