-- The well-formed case lines, once per matching line of the state list.
SELECT c.*, s.id AS state_id
FROM case_lines AS c
JOIN code_lines AS s ON s.dimension = 'state' AND s.name_key = state_key
WHERE well_formed
