"""Row-level column expressions for messages, timestamp strings and candles."""
