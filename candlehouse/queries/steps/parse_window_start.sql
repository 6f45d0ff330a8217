SELECT topic, partition, "offset", window_start, starts_at AT TIME ZONE 'UTC' AS window_start_ts
FROM well_formed
WHERE topic = 'candles'
