SELECT line_id, min(state_id) AS state_id, min(county_id) AS county_id
FROM raw_cases
JOIN dim_state AS s ON s.name COLLATE NOCASE.NOACCENT = coalesce(state, '')
JOIN dim_county AS c ON c.name COLLATE NOCASE.NOACCENT = coalesce(county, '')
GROUP BY line_id
