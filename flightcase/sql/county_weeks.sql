-- Each county's last record per week.
SELECT state_id, county_id, date_trunc('week', date)::DATE AS week_start, cases::BIGINT AS cases
FROM fact_case
QUALIFY row_number() OVER (
    PARTITION BY state_id, county_id, week_start ORDER BY date DESC, record_id DESC
) = 1
