WITH known AS (
    SELECT dimension, code_key FROM stored_codes UNION SELECT dimension, code_key FROM code_lines
),
afterwards AS (
    SELECT date, distance, false AS is_added FROM fact_flight
    UNION ALL
    SELECT date, distance, true
    FROM flight_lines
    WHERE well_formed
        AND airline_key IN (SELECT code_key FROM known WHERE dimension = 'airline')
        AND origin_key IN (SELECT code_key FROM known WHERE dimension = 'airport')
        AND dest_key IN (SELECT code_key FROM known WHERE dimension = 'airport')
        AND origin_state_key IN (SELECT code_key FROM known WHERE dimension = 'state')
        AND dest_state_key IN (SELECT code_key FROM known WHERE dimension = 'state')
)
SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after,
    coalesce(sum(distance), 0)::BIGINT AS miles_after
FROM afterwards
GROUP BY ALL
