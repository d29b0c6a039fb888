SELECT
    line_id,
    a.id AS airline_id,
    o.id AS origin_airport_id,
    os.id AS origin_state_id,
    d.id AS destination_airport_id,
    ds.id AS destination_state_id
FROM flight_lines
JOIN stored_codes AS a ON a.dimension = 'airline' AND a.code_key = airline_key
JOIN stored_codes AS o ON o.dimension = 'airport' AND o.code_key = origin_key
JOIN stored_codes AS os ON os.dimension = 'state' AND os.code_key = origin_state_key
JOIN stored_codes AS d ON d.dimension = 'airport' AND d.code_key = dest_key
JOIN stored_codes AS ds ON ds.dimension = 'state' AND ds.code_key = dest_state_key
