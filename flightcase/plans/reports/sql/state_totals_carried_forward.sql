WITH spans AS (
    SELECT
        *,
        lead(date, 1, 'infinity') OVER (PARTITION BY state_id, county_id ORDER BY date) AS ends
    FROM county_days
),
totals AS (
    SELECT
        state_id,
        days.date,
        sum(cases)::BIGINT AS cases,
        count(*) FILTER (spans.date = days.date) AS counties_reporting,
        count(*) FILTER (spans.date < days.date) AS counties_carried
    FROM spans
    JOIN (SELECT DISTINCT date FROM fact_case) AS days
        ON days.date >= spans.date AND days.date < ends
    GROUP BY state_id, days.date
)
SELECT
    state_id, date, cases,
    cases - lag(cases, 1, 0) OVER (PARTITION BY state_id ORDER BY date) AS new_cases,
    counties_reporting, counties_carried
FROM totals
