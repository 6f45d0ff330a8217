WITH unknown AS (
    SELECT stock_code AS old_code, regexp_replace(trim(stock_code, ' '), '^A', '') AS bare, count(*) AS row_count
    FROM candle_archive
    ANTI JOIN stock_listings USING (stock_code)
    WHERE stock_code <> ''
    GROUP BY ALL
)
SELECT old_code, stock_code AS new_code, row_count
FROM unknown
LEFT JOIN stock_listings ON stock_code = if(regexp_full_match(bare, '[0-9]{1,5}'), lpad(bare, 6, '0'), bare)
