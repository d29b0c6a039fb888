SELECT
    date,
    name AS state,
    flights AS number_of_flights,
    coalesce(cases - previous_cases, cases, 0) AS number_of_new_cases
FROM state_departures
JOIN dim_state USING (state_id)
LEFT JOIN state_totals USING (date, state_id)
ORDER BY date, state_id
