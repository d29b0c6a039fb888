SELECT date, cases, deaths, state_id, dense_rank() OVER (ORDER BY first_line_id) AS county_id
FROM (SELECT *, min(line_id) OVER (PARTITION BY county_key) AS first_line_id FROM usable_cases)
