SELECT
    month, airline_id, origin_state_id,
    count(*) AS flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    sum(distance)::BIGINT AS total_miles,
    avg(air_time) AS average_airtime
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM fact_flight)
GROUP BY CUBE (month, airline_id, origin_state_id)
HAVING count(*) > 0
