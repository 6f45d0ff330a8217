SELECT topic, partition,
    lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") + 1 AS first_missing,
    "offset" - 1 AS last_missing,
    "offset" - first_missing AS missing
FROM candle_log
QUALIFY missing > 0
