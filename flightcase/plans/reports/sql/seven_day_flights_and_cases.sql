WITH days AS (
    SELECT date, state_id, flights, cases - previous_cases AS new_cases
    FROM state_departures FULL JOIN state_totals USING (date, state_id)
)
SELECT
    a.state_id,
    a.date,
    coalesce(sum(b.flights), 0) / 7 AS mean_flights,
    count(b.new_cases)::INTEGER AS known_days,
    avg(b.new_cases) AS mean_new_cases
FROM days AS a
JOIN days AS b ON b.state_id = a.state_id AND b.date BETWEEN a.date - 6 AND a.date
WHERE a.state_id IN (SELECT state_id FROM dim_state)
GROUP BY ALL
