WITH starts AS (
    SELECT aircraft, date, date AS first_date
    FROM (SELECT DISTINCT aircraft, date FROM flown WHERE aircraft <> '')
    QUALIFY coalesce(date - lag(date) OVER (PARTITION BY aircraft ORDER BY date) > 7, true)
)
SELECT
    aircraft AS tail_number,
    first_date,
    max(flown.date) AS last_date,
    count(*) AS flights,
    coalesce(sum(distance), 0)::BIGINT AS miles
FROM flown ASOF JOIN starts USING (aircraft, date)
GROUP BY aircraft, first_date
