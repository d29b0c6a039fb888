SELECT line_id, min(county_id) AS county_id
FROM case_lines JOIN extended_counties ON strip_accents(lower(name)) = county_key
WHERE well_formed
GROUP BY line_id
