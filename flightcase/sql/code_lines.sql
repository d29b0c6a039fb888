-- The lines of the three code lists, with ids in file order and the keys that they match by.
SELECT
    dimension,
    line_no,
    row_number() OVER (PARTITION BY dimension ORDER BY line_no) AS id,
    coalesce(code, '') AS code,
    coalesce(description, '') AS name,
    strip_accents(lower(coalesce(code, ''))) AS code_key,
    strip_accents(lower(coalesce(description, ''))) AS name_key
FROM (
    SELECT 'airline' AS dimension, * FROM raw_airlines
    UNION ALL SELECT 'airport', * FROM raw_airports
    UNION ALL SELECT 'state', * FROM raw_states
)
