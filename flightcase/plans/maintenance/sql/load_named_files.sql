WITH named AS (
    SELECT DISTINCT
        file_path,
        CASE
            WHEN regexp_matches(file_path, '^flights/[^/]*$') THEN 'flights'
            WHEN starts_with(file_path, 'cases/') THEN 'cases'
            ELSE regexp_extract(file_path, '^lookups/(airlines|airports|states)', 1)
        END AS input
    FROM drop_lines
),
lines AS (
    SELECT
        *,
        len(fields) <> CASE input WHEN 'flights' THEN 15 WHEN 'cases' THEN 6 ELSE 2 END
            AS is_ragged,
        [strip_accents(lower(field)) FOR field IN fields] AS keys,
        [regexp_full_match(field, '(-?\d{1,9}(\.\d+)?)?') FOR field IN fields] AS is_count,
        regexp_full_match(fields[1], '[1-9]\d{3}-\d\d-\d\d')
            AND try_cast(fields[1] AS DATE) IS NOT NULL AS is_dated
    FROM dropped_fields JOIN named USING (file_path)
    WHERE line <> ''
),
codes AS (
    SELECT dimension || 's' AS input, code_key, name_key FROM stored_codes
    UNION ALL
    SELECT input, keys[1], keys[2] FROM lines WHERE NOT is_ragged
),
known AS (
    SELECT
        coalesce(list(code_key) FILTER (input = 'airlines'), []) AS airlines,
        coalesce(list(code_key) FILTER (input = 'airports'), []) AS airports,
        coalesce(list(code_key) FILTER (input = 'states'), []) AS states,
        coalesce(list(name_key) FILTER (input = 'states'), []) AS state_names
    FROM codes
),
outcomes AS (
    SELECT
        file_path,
        try_cast(fields[CASE input WHEN 'flights' THEN 14 WHEN 'cases' THEN 5 END] AS INTEGER)
            AS measure,
        CASE
            WHEN is_ragged THEN 'ragged'
            WHEN input = 'flights' AND NOT (
                is_dated AND fields[3] <> '' AND length(fields[4]) <= 10
                AND is_count[3] AND is_count[11] AND is_count[13] AND is_count[14]
            ) THEN 'malformed'
            WHEN input = 'flights' AND NOT (
                list_contains(airlines, keys[2])
                AND list_has_all(airports, [keys[5], keys[8]])
                AND list_has_all(states, [keys[7], keys[10]])
            ) THEN 'unmatched'
            WHEN input = 'cases' AND NOT (is_dated AND is_count[5] AND is_count[6]) THEN 'malformed'
            WHEN input = 'cases' AND NOT list_contains(state_names, keys[3]) THEN 'unmatched'
            ELSE 'added'
        END AS outcome
    FROM lines, known
)
SELECT
    file_path,
    input,
    count(*) FILTER (outcome = 'ragged') AS ragged_lines,
    count(*) FILTER (outcome = 'malformed') AS malformed_lines,
    count(*) FILTER (outcome = 'unmatched') AS unmatched_lines,
    count(*) FILTER (outcome = 'added') AS rows_added,
    coalesce(sum(measure) FILTER (outcome = 'added'), 0)::BIGINT AS measure_sum
FROM named LEFT JOIN outcomes USING (file_path)
WHERE input <> ''
GROUP BY ALL
