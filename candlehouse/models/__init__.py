"""Statistical models fitted to archived candles."""
