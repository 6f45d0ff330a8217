SELECT * FROM candle_archive
WHERE stock_code = '000417' AND year = 2024 AND month = 12 AND day = 17
