SELECT
    airline_id,
    count(*) AS flights,
    if(count(DISTINCT distance) > 1, regr_intercept(air_time, distance), NULL) AS intercept,
    if(count(DISTINCT distance) > 1, regr_slope(air_time, distance), NULL) AS minutes_per_mile,
    CASE WHEN count(DISTINCT distance) > 1 AND count(DISTINCT air_time) > 1
        THEN regr_r2(air_time, distance) END AS r_squared
FROM flown
WHERE air_time > 0 AND distance > 0
GROUP BY airline_id
