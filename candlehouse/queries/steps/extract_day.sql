SELECT topic, partition, "offset", day
FROM feed_rows
