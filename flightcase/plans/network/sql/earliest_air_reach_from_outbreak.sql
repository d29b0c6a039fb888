WITH RECURSIVE first_cases AS (
    SELECT date, state_id FROM fact_case WHERE cases > 0 QUALIFY date = min(date) OVER ()
),
landings(airport_id, date) AS (
    SELECT destination_airport_id, f.date
    FROM flown AS f JOIN first_cases AS c ON c.state_id = origin_state_id AND f.date >= c.date
    UNION
    SELECT destination_airport_id, f.date
    FROM flown AS f
    JOIN (SELECT airport_id, min(date) AS date FROM landings GROUP BY ALL) AS l
        ON l.airport_id = origin_airport_id AND f.date > l.date
)
SELECT
    airport_id,
    min(date) AS reached_date,
    (min(date) - (SELECT min(date) FROM first_cases))::INTEGER AS days_after_start
FROM landings
GROUP BY airport_id
