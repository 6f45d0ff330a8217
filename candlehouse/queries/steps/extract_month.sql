SELECT topic, partition, "offset", month
FROM feed_rows
