WITH bulk AS (
    SELECT
        date_trunc('month', date)::DATE AS month,
        count(*) AS flights,
        sum(distance) AS miles,
        avg(coalesce(air_time, 0)) AS airtime
    FROM listed_flights
    GROUP BY ALL
),
once AS (
    SELECT
        date_trunc('month', date)::DATE AS month,
        count(*) AS flights,
        sum(distance) AS miles,
        avg(air_time) AS airtime
    FROM flight_lines SEMI JOIN listed_flights USING (line_id)
    GROUP BY ALL
),
months AS (
    SELECT date_trunc('month', date)::DATE AS month, count(*) AS line_count
    FROM flight_lines
    WHERE well_formed
    GROUP BY ALL
)
SELECT
    month,
    line_count,
    coalesce(bulk.flights, 0) AS bulk_flights,
    coalesce(once.flights, 0) AS strict_flights,
    coalesce(bulk.miles, 0)::BIGINT AS bulk_miles,
    coalesce(once.miles, 0)::BIGINT AS strict_miles,
    bulk.airtime AS bulk_average_airtime,
    once.airtime AS strict_average_airtime
FROM months LEFT JOIN bulk USING (month) LEFT JOIN once USING (month)
