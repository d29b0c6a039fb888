WITH counties AS (
    SELECT
        county_key,
        row_number() OVER (ORDER BY min(line_id)) AS county_id,
        arg_min(county, line_id) AS county_name
    FROM case_lines
    WHERE well_formed
    GROUP BY county_key
)
SELECT line_id, state_id, date, county_id, county_name, cases, deaths
FROM listed_cases JOIN counties USING (county_key)
