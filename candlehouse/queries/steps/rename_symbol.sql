SELECT topic, partition, "offset", stock_code
FROM well_formed
WHERE topic = 'candles'
