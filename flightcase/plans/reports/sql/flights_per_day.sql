SELECT date, count(flight_id) AS flights_per_day
FROM fact_flight
GROUP BY ALL
ORDER BY flights_per_day DESC, date
