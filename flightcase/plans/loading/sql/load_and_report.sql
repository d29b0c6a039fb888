WITH totals AS (SELECT date, state_id, sum(cases)::BIGINT AS cases FROM listed_cases GROUP BY ALL),
departures AS (
    SELECT date, origin_state_id AS state_id, count(*) AS flights FROM listed_flights GROUP BY ALL
)
SELECT
    d.date,
    d.state_id,
    s.name AS state,
    flights AS number_of_flights,
    coalesce(today.cases - coalesce(before.cases, 0), 0) AS number_of_new_cases
FROM departures AS d
JOIN code_lines AS s ON s.dimension = 'state' AND s.id = d.state_id
LEFT JOIN totals AS today ON today.state_id = d.state_id AND today.date = d.date
LEFT JOIN totals AS before ON before.state_id = d.state_id AND before.date = d.date - 1
ORDER BY d.date, d.state_id
