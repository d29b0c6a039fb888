SELECT airline_id, count(air_time) AS timed_flights FROM fact_flight GROUP BY ALL
