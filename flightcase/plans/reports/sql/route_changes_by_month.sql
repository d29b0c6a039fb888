WITH service AS (
    SELECT DISTINCT airline_id, origin_airport_id AS a, destination_airport_id AS b, month
    FROM flown
),
debuts AS (SELECT airline_id, a, b, min(month) AS debut FROM service GROUP BY ALL),
compared AS (
    SELECT *
    FROM (SELECT *, true AS now FROM service)
    FULL JOIN (
        SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month), true AS before FROM service
    ) USING (airline_id, a, b, month)
)
SELECT
    airline_id,
    month,
    count(now) AS served,
    count(*) FILTER (month = debut) AS opened,
    count(now) FILTER (before IS NULL AND month > debut) AS resumed,
    count(before) FILTER (now IS NULL) AS dropped
FROM compared JOIN debuts USING (airline_id, a, b)
WHERE month <= (SELECT max(date) FROM fact_flight)
GROUP BY airline_id, month
