-- Each county's last-loaded record per day.
SELECT *
FROM fact_case
QUALIFY record_id = max(record_id) OVER (PARTITION BY state_id, county_id, date)
