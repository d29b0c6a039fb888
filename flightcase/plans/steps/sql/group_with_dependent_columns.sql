SELECT airport_id, code, name, count(*) AS arrivals
FROM fact_flight JOIN dim_airport ON airport_id = destination_airport_id
GROUP BY ALL
