SELECT
    min(line_id) AS first_line_id,
    arg_min(county, line_id) AS name,
    count(*) AS line_count,
    count(DISTINCT county) AS spellings,
    count(DISTINCT strip_accents(lower(nullif(state, '')))) AS states,
    count(DISTINCT nullif(fips, '')) AS fips_codes
FROM raw_cases
WHERE county <> ''
GROUP BY strip_accents(lower(county))
HAVING spellings > 1 OR states > 1 OR fips_codes > 1
