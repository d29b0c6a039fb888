SELECT * FROM fact_flight
