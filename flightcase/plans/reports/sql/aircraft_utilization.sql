SELECT
    aircraft AS tail_number,
    count(*) AS flights,
    count(DISTINCT date) AS active_days,
    min(date) AS first_date,
    max(date) AS last_date,
    coalesce(sum(air_time), 0)::BIGINT AS air_minutes,
    coalesce(sum(distance), 0)::BIGINT AS miles,
    greatest(coalesce(max(step) - 1, 0), 0)::INTEGER AS longest_idle_days
FROM (SELECT *, date - lag(date) OVER (PARTITION BY aircraft ORDER BY date) AS step FROM flown)
WHERE aircraft <> ''
GROUP BY aircraft
