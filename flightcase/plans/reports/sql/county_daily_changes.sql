SELECT
    a.state_id, a.county_id, a.date,
    b.date IS NOT NULL AS has_previous_day,
    a.cases::BIGINT - coalesce(b.cases, 0) AS new_cases,
    a.deaths::BIGINT - coalesce(b.deaths, 0) AS new_deaths,
    coalesce(a.cases < b.cases OR a.deaths < b.deaths, false) AS is_decrease
FROM county_days AS a
LEFT JOIN county_days AS b
    ON b.state_id = a.state_id AND b.county_id = a.county_id AND b.date = a.date - 1
