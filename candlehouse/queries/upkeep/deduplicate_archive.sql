SELECT DISTINCT * FROM stored_rows
