SELECT
    date, airline_id, flight_number, origin_airport_id,
    count(*) AS copies,
    count(DISTINCT (
        tail_number, cancelled, duplicate, distance, air_time,
        origin_state_id, destination_airport_id, destination_state_id
    )) AS versions,
    min(flight_id) AS first_flight_id,
    max(flight_id) AS last_flight_id
FROM fact_flight
GROUP BY ALL
HAVING count(*) > 1
