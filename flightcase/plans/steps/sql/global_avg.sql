SELECT avg(distance)::DECIMAL(14, 4) AS average_distance FROM fact_flight
