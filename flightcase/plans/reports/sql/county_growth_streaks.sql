WITH rising AS (
    SELECT a.state_id, a.county_id, a.week_start, a.cases - b.cases AS gain
    FROM county_weeks AS a
    JOIN county_weeks AS b ON b.state_id = a.state_id AND b.county_id = a.county_id
        AND b.week_start = a.week_start - 7
    JOIN county_weeks AS c ON c.state_id = a.state_id AND c.county_id = a.county_id
        AND c.week_start = a.week_start - 14
    WHERE a.cases - b.cases > b.cases - c.cases
),
starts AS (
    SELECT state_id, county_id, week_start, week_start AS first_week
    FROM rising
    QUALIFY lag(week_start) OVER (PARTITION BY state_id, county_id ORDER BY week_start)
        IS DISTINCT FROM week_start - 7
)
SELECT
    state_id, county_id, first_week,
    max(rising.week_start) AS last_week,
    count(*)::INTEGER AS weeks,
    sum(gain)::BIGINT AS cases_gained
FROM rising ASOF JOIN starts USING (state_id, county_id, week_start)
GROUP BY ALL
HAVING count(*) >= 3
