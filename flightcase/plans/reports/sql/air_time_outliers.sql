SELECT
    flight_id, origin_airport_id, destination_airport_id, air_time,
    count(*) OVER route AS route_flights,
    median(air_time::DOUBLE) OVER route AS route_median
FROM flown
WHERE air_time > 0
WINDOW route AS (PARTITION BY origin_airport_id, destination_airport_id)
QUALIFY air_time > 2 * route_median OR air_time < route_median / 2
