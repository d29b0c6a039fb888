WITH calendar AS (
    SELECT
        state_id,
        county_id,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM fact_case
    GROUP BY state_id, county_id
),
reports AS (
    SELECT
        * EXCLUDE (record_id, value),
        min(value) OVER (PARTITION BY state_id, county_id, counter ORDER BY date DESC)::BIGINT
            AS value
    FROM county_days UNPIVOT (value FOR counter IN (cases, deaths))
    WHERE value > 0
),
repaired AS (
    SELECT
        c.*,
        coalesce(
            b.value + (a.value - b.value) * (c.date - b.date) // (a.date - b.date), b.value, 0
        )::INTEGER AS value
    FROM (SELECT *, unnest(['cases', 'deaths']) AS counter FROM calendar) AS c
    ASOF LEFT JOIN reports AS b
        ON b.state_id = c.state_id AND b.county_id = c.county_id AND b.counter = c.counter
        AND c.date >= b.date
    ASOF LEFT JOIN reports AS a
        ON a.state_id = c.state_id AND a.county_id = c.county_id AND a.counter = c.counter
        AND c.date < a.date
),
days AS (
    SELECT
        state_id,
        county_id,
        date,
        record_id IS NOT NULL AS has_record,
        max(value) FILTER (counter = 'cases') AS cases,
        max(value) FILTER (counter = 'deaths') AS deaths
    FROM repaired LEFT JOIN county_days USING (state_id, county_id, date)
    GROUP BY ALL
)
SELECT
    *,
    cases - lag(cases, 1, 0) OVER series AS new_cases,
    deaths - lag(deaths, 1, 0) OVER series AS new_deaths
FROM days
WINDOW series AS (PARTITION BY state_id, county_id ORDER BY date)
