SELECT
    state_id,
    name,
    count(flights + cases) AS days_with_both,
    count(flights) FILTER (cases IS NULL) AS days_flights_only,
    count(cases) FILTER (flights IS NULL) AS days_cases_only,
    coalesce(sum(flights) FILTER (cases IS NULL), 0)::BIGINT AS flights_without_cases
FROM (SELECT * FROM state_departures FULL JOIN state_totals USING (date, state_id))
FULL JOIN dim_state USING (state_id)
GROUP BY ALL
