-- The well-formed case lines of stored states, with the lowest matching state id.
SELECT c.*, state_id
FROM case_lines AS c
JOIN (
    SELECT strip_accents(lower(name)) AS state_key, min(state_id) AS state_id
    FROM dim_state
    GROUP BY ALL
) USING (state_key)
WHERE well_formed
