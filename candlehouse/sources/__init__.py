"""Data sources and sinks: the Kafka topic, its file-based copy, and partitioned tables."""
