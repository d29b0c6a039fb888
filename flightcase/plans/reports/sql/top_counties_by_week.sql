WITH changes AS (
    SELECT
        *,
        cases - lag(cases, 1, 0) OVER (PARTITION BY state_id, county_id ORDER BY week_start)
            AS new_cases
    FROM county_weeks
)
SELECT
    state_id,
    week_start,
    row_number() OVER (
        PARTITION BY state_id, week_start ORDER BY new_cases DESC, county_id
    )::INTEGER AS place,
    county_id,
    name AS county_name,
    new_cases
FROM changes JOIN dim_county USING (county_id)
WHERE new_cases > 0
QUALIFY place <= 3
