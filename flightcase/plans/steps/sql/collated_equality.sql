SELECT state, count(*) AS line_count, state_id
FROM raw_cases JOIN dim_state ON name COLLATE NOCASE.NOACCENT = coalesce(state, '')
GROUP BY ALL
