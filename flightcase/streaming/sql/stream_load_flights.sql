SELECT
    line_id,
    CASE
        WHEN NOT l.well_formed THEN 'malformed'
        WHEN airline_id IS NULL THEN 'unmatched'
        ELSE 'loaded'
    END AS outcome,
    u.date, airline_id, origin_airport_id, destination_airport_id
FROM flight_lines AS l LEFT JOIN usable_flights AS u USING (line_id)
