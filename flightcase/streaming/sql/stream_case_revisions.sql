SELECT
    record_id, state_id, county_id, date,
    CASE
        WHEN cases = lag(cases) OVER same_day AND deaths = lag(deaths) OVER same_day THEN 'repeat'
        WHEN row_number() OVER same_day > 1 THEN 'correction'
        WHEN max(date) OVER same_county > date THEN 'late'
    END AS kind,
    cases::BIGINT - lag(cases) OVER same_day AS cases_change
FROM fact_case
WINDOW
    same_day AS (PARTITION BY state_id, county_id, date ORDER BY record_id),
    same_county AS (PARTITION BY state_id, county_id ORDER BY record_id)
QUALIFY kind IS NOT NULL
