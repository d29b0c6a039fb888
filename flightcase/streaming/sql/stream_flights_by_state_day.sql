SELECT
    date, state_id, name,
    count(*) AS number_of_flights,
    count(*) FILTER (cancelled) AS cancelled_flights
FROM fact_flight JOIN dim_state ON state_id = origin_state_id
GROUP BY ALL
