SELECT code, name, count(*) AS number_of_flights_departing
FROM fact_flight JOIN dim_airport ON airport_id = origin_airport_id
GROUP BY airport_id, code, name
ORDER BY number_of_flights_departing DESC, airport_id
