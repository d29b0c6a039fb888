WITH legs AS (
    SELECT
        *,
        translate(tail_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS aircraft
    FROM fact_flight
)
SELECT
    sold.flight_id,
    sold.date,
    sold.airline_id,
    count(own.flight_id) OVER (PARTITION BY sold.flight_id) AS candidates,
    own.flight_id AS operated_flight_id,
    own.airline_id AS operating_airline_id
FROM legs AS sold
LEFT JOIN legs AS own
    ON own.duplicate IS NOT TRUE
    AND own.airline_id <> sold.airline_id
    AND own.date = sold.date
    AND own.origin_airport_id = sold.origin_airport_id
    AND own.destination_airport_id = sold.destination_airport_id
    AND own.aircraft = sold.aircraft
    AND own.aircraft <> ''
WHERE sold.duplicate
QUALIFY row_number() OVER (
    PARTITION BY sold.flight_id
    ORDER BY coalesce(own.air_time, 0) = coalesce(sold.air_time, 0) DESC, own.flight_id DESC
) = 1
