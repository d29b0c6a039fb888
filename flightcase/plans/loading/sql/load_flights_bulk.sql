SELECT
    line_id, date, flight_number, tail_number, cancelled,
    strip_accents(lower(dup)) = 'y' AS duplicate,
    coalesce(distance, 0) AS distance,
    coalesce(air_time, 0) AS air_time,
    airline_id, origin_airport_id, origin_state_id, destination_airport_id, destination_state_id
FROM listed_flights
