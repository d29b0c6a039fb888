SELECT * EXCLUDE (file_path, placeholder) FROM dropped_flights
