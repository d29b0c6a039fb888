SELECT
    line_id, date, flight_number, tail_number, cancelled,
    dup = 'Y' AS duplicate,
    distance,
    air_time,
    min(airline_id) AS airline_id,
    min(origin_airport_id) AS origin_airport_id,
    min(origin_state_id) AS origin_state_id,
    min(destination_airport_id) AS destination_airport_id,
    min(destination_state_id) AS destination_state_id
FROM listed_flights
GROUP BY ALL
