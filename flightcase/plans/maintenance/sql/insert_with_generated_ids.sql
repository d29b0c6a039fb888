WITH stored AS (
    SELECT dimension, id, code, name FROM stored_codes
    UNION ALL
    SELECT 'county', county_id, NULL, name FROM dim_county
),
inserted AS (
    SELECT dimension, id AS place, code, name FROM code_lines
    UNION ALL
    SELECT 'county', row_number() OVER (ORDER BY min(line_id)), NULL, arg_min(county, line_id)
    FROM case_lines
    GROUP BY county_key
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT
    dimension,
    place + (SELECT coalesce(max(id), 0) FROM stored WHERE stored.dimension = inserted.dimension),
    code,
    name,
    true
FROM inserted
