WITH shares AS (
    SELECT
        origin_airport_id,
        date_trunc('month', date)::DATE AS month,
        airline_id,
        count(*) AS flights,
        count(*) / sum(count(*)) OVER (PARTITION BY origin_airport_id, month) AS share
    FROM fact_flight
    GROUP BY origin_airport_id, month, airline_id
)
SELECT
    origin_airport_id,
    month,
    sum(flights)::BIGINT AS departures,
    count(*) AS airlines,
    first(airline_id ORDER BY flights DESC, airline_id) AS top_airline_id,
    max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY ALL
