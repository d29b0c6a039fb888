SELECT role, value, count(*) AS line_count, min(line_id) AS first_line_id
FROM used_values ANTI JOIN listed_values USING (key_kind, match_key)
GROUP BY ALL
