-- The rows of the three stored code dimensions, with the keys that they match by.
SELECT *, strip_accents(lower(code)) AS code_key, strip_accents(lower(name)) AS name_key
FROM (
    SELECT 'airline' AS dimension, airline_id AS id, code, name FROM dim_airline
    UNION ALL SELECT 'airport', * FROM dim_airport
    UNION ALL SELECT 'state', * FROM dim_state
)
