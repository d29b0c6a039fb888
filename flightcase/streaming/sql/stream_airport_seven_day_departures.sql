SELECT
    origin_airport_id,
    window_start,
    window_start + 6 AS window_end,
    count(*) AS departures,
    count(*) FILTER (cancelled) AS cancelled_flights
FROM (SELECT *, date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM fact_flight)
GROUP BY ALL
