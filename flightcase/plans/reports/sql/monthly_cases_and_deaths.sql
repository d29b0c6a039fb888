WITH closings AS (
    SELECT *, date_trunc('month', date)::DATE AS month
    FROM county_days
    QUALIFY date = max(date) OVER (PARTITION BY state_id, county_id, month)
)
SELECT
    a.state_id, a.month, name,
    count(*) AS counties,
    sum(a.cases::BIGINT - coalesce(b.cases, 0))::BIGINT AS new_cases,
    sum(a.deaths::BIGINT - coalesce(b.deaths, 0))::BIGINT AS new_deaths,
    CASE WHEN new_cases > 0 THEN new_deaths / new_cases END AS deaths_per_case
FROM closings AS a
ASOF LEFT JOIN closings AS b
    ON b.state_id = a.state_id AND b.county_id = a.county_id AND a.month > b.month
JOIN dim_state ON dim_state.state_id = a.state_id
GROUP BY a.state_id, a.month, name
