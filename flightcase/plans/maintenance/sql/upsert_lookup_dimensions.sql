WITH current AS (
    SELECT * FROM code_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY dimension, code_key)
),
stored AS (
    SELECT *, id = min(id) OVER (PARTITION BY dimension, code_key) AS is_first FROM stored_codes
)
SELECT
    s.dimension, s.id, s.code,
    coalesce(c.name, s.name) AS name,
    if(c.name <> s.name, 'updated', 'unchanged') AS action
FROM stored AS s
LEFT JOIN current AS c ON is_first AND c.dimension = s.dimension AND c.code_key = s.code_key
UNION ALL
SELECT
    dimension,
    (SELECT coalesce(max(id), 0) FROM stored WHERE stored.dimension = c.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY line_no),
    code, name, 'inserted'
FROM current AS c ANTI JOIN stored USING (dimension, code_key)
