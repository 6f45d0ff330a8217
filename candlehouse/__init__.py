"""Archive a Kafka feed of stock candles as partitioned Parquet, and maintain and analyse the archive."""
