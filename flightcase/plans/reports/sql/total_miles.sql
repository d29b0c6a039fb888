SELECT sum(distance)::BIGINT AS total_miles FROM fact_flight
