-- The well-formed flight lines whose codes are all stored, with the lowest matching ids.
WITH ids AS (SELECT dimension, code_key, min(id) AS id FROM stored_codes GROUP BY ALL)
SELECT f.*, a.id AS airline_id, o.id AS origin_airport_id, d.id AS destination_airport_id
FROM flight_lines AS f
JOIN ids AS a ON a.dimension = 'airline' AND a.code_key = airline_key
JOIN ids AS o ON o.dimension = 'airport' AND o.code_key = origin_key
JOIN ids AS os ON os.dimension = 'state' AND os.code_key = origin_state_key
JOIN ids AS d ON d.dimension = 'airport' AND d.code_key = dest_key
JOIN ids AS ds ON ds.dimension = 'state' AND ds.code_key = dest_state_key
WHERE well_formed
