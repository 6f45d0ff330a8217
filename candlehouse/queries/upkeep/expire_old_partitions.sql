SELECT * FROM stored_rows
WHERE year IS NULL OR month IS NULL OR day IS NULL OR [year, month, day] >= [2024, 12, 9]
