SELECT * FROM dropped_flights
