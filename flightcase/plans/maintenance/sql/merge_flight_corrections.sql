WITH latest AS (
    SELECT * FROM usable_flights
    QUALIFY line_id = max(line_id) OVER (
        PARTITION BY date, airline_id, flight_number, origin_airport_id
    )
)
SELECT
    flight_id AS stored_flight_id, date, airline_id, flight_number, origin_airport_id,
    if(line_id IS NULL, s.tail_number, l.tail_number) AS tail_number,
    if(line_id IS NULL, s.cancelled, l.cancelled) AS cancelled,
    if(line_id IS NULL, s.distance, l.distance) AS distance,
    if(line_id IS NULL, s.air_time, l.air_time) AS air_time,
    CASE
        WHEN flight_id IS NULL THEN 'inserted'
        WHEN line_id IS NULL THEN 'unchanged'
        WHEN s.tail_number <> l.tail_number
            OR s.cancelled IS DISTINCT FROM l.cancelled
            OR s.distance IS DISTINCT FROM l.distance
            OR s.air_time IS DISTINCT FROM l.air_time THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM fact_flight AS s
FULL JOIN latest AS l USING (date, airline_id, flight_number, origin_airport_id)
