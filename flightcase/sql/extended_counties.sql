-- The stored counties, followed by the unseen names of the well-formed case lines.
SELECT county_id, name, false AS is_new FROM dim_county
UNION ALL
SELECT
    (SELECT coalesce(max(county_id), 0) FROM dim_county)
        + row_number() OVER (ORDER BY min(line_id)),
    arg_min(county, line_id),
    true
FROM case_lines
WHERE well_formed AND county_key NOT IN (SELECT strip_accents(lower(name)) FROM dim_county)
GROUP BY county_key
