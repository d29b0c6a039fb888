SELECT airline_id, origin_airport_id, destination_airport_id, count(*) AS flights_estimate
FROM fact_flight
GROUP BY ALL
HAVING 500 * count(*) >= (SELECT count(*) FROM fact_flight)
