SELECT min(line_id) AS line_id, arg_min(county, line_id) AS name FROM case_lines GROUP BY county_key
