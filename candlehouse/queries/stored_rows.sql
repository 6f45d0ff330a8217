-- The archive table as it reads back from folders.
SELECT * REPLACE (nullif(stock_code, '') AS stock_code) FROM candle_archive
