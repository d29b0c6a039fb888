SELECT
    origin_airport_id,
    destination_airport_id,
    o.code AS origin_code,
    d.code AS destination_code,
    count(*) AS flights,
    count(DISTINCT airline_id) AS airlines,
    coalesce(sum(distance), 0)::BIGINT AS total_miles,
    avg(air_time) FILTER (air_time > 0) AS average_airtime,
    rank() OVER (ORDER BY count(*) DESC) AS route_rank
FROM fact_flight
JOIN dim_airport AS o ON o.airport_id = origin_airport_id
JOIN dim_airport AS d ON d.airport_id = destination_airport_id
GROUP BY origin_airport_id, destination_airport_id, o.code, d.code
ORDER BY route_rank, origin_airport_id, destination_airport_id
