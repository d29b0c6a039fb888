-- Whole ten-thousandths, so that no binary fraction decides a half.
SELECT (
    sign(sum(air_time)) * ((20000 * abs(sum(air_time)) + count(air_time)) // (2 * count(air_time)))
    * 0.0001
)::DECIMAL(14, 4) AS average_airtime
FROM fact_flight
