SELECT line_no, code, description AS name, 'airline' AS dimension FROM raw_airlines
UNION ALL SELECT *, 'airport' FROM raw_airports
UNION ALL SELECT *, 'state' FROM raw_states
