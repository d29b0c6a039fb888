SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) FILTER (is_new IS NULL) AS rows_before,
    count(is_new) AS rows_added,
    count(*) FILTER (is_new) AS rows_of_new_counties
FROM (
    SELECT date, NULL AS is_new FROM fact_case
    UNION ALL
    SELECT date, county_key NOT IN (SELECT strip_accents(lower(name)) FROM dim_county)
    FROM usable_cases
)
GROUP BY ALL
