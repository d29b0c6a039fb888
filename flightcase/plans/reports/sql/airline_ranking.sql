SELECT name, count(*) AS number_of_flights
FROM fact_flight JOIN dim_airline USING (airline_id)
GROUP BY airline_id, name
ORDER BY number_of_flights DESC, airline_id
