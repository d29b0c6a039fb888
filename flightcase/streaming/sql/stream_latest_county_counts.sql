SELECT
    state_id, county_id, record_id, date, cases, deaths,
    count(*) OVER (PARTITION BY state_id, county_id) AS records_seen
FROM fact_case
QUALIFY row_number() OVER (PARTITION BY state_id, county_id ORDER BY date DESC, record_id DESC) = 1
