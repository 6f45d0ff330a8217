SELECT topic, partition, "offset", year
FROM feed_rows
