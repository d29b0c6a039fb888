SELECT * EXCLUDE (placeholder) FROM dropped_flights WHERE file_path NOT LIKE '%/%/%'
