-- The well-formed flight lines, once per combination of matching code list lines.
SELECT
    f.*,
    a.id AS airline_id,
    o.id AS origin_airport_id,
    os.id AS origin_state_id,
    d.id AS destination_airport_id,
    ds.id AS destination_state_id
FROM flight_lines AS f
JOIN code_lines AS a ON a.dimension = 'airline' AND a.code_key = airline_key
JOIN code_lines AS o ON o.dimension = 'airport' AND o.code_key = origin_key
JOIN code_lines AS os ON os.dimension = 'state' AND os.code_key = origin_state_key
JOIN code_lines AS d ON d.dimension = 'airport' AND d.code_key = dest_key
JOIN code_lines AS ds ON ds.dimension = 'state' AND ds.code_key = dest_state_key
WHERE well_formed
