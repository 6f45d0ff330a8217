SELECT topic, partition, "offset", millis AS timestamp
FROM well_formed
WHERE topic = 'candles'
