-- Each state's summed counters per day, beside those of the calendar day before.
WITH totals AS (
    SELECT date, state_id, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM fact_case
    GROUP BY ALL
)
SELECT today.*, before.cases AS previous_cases, before.deaths AS previous_deaths
FROM totals AS today
LEFT JOIN totals AS before ON before.state_id = today.state_id AND before.date = today.date - 1
