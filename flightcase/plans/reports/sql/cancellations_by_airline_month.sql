SELECT
    airline_id,
    date_trunc('month', date)::DATE AS month,
    name,
    count(*) AS flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    count(*) FILTER (cancelled IS NULL) AS unknown_flights,
    avg(cancelled::INTEGER) AS cancellation_rate
FROM fact_flight JOIN dim_airline USING (airline_id)
GROUP BY ALL
