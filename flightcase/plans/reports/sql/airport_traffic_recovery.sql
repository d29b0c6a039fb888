WITH movements AS (
    SELECT origin_airport_id AS airport_id, month AS flown_in, true AS is_departure FROM flown
    UNION ALL SELECT destination_airport_id, month, false FROM flown
),
months AS (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM fact_flight),
traffic AS (
    SELECT
        airport_id, month, code,
        count(*) FILTER (flown_in = month AND is_departure) AS departures,
        count(*) FILTER (flown_in = month AND NOT is_departure) AS arrivals
    FROM months, movements JOIN dim_airport USING (airport_id)
    GROUP BY airport_id, month, code
)
SELECT
    *,
    (departures + arrivals)
        / nullif(arg_min(departures + arrivals, month) OVER (PARTITION BY airport_id), 0)
        AS baseline_ratio
FROM traffic
