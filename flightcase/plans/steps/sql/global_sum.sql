SELECT sum(air_time)::BIGINT AS total_minutes FROM fact_flight
