SELECT 'raw_airlines' AS table_name, count(*) AS line_count FROM raw_airlines
UNION ALL SELECT 'raw_airports', count(*) FROM raw_airports
UNION ALL SELECT 'raw_states', count(*) FROM raw_states
UNION ALL SELECT 'raw_flights', count(*) FROM raw_flights
UNION ALL SELECT 'raw_cases', count(*) FROM raw_cases
