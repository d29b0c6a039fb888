WITH flows AS (
    SELECT
        date_trunc('week', date)::DATE AS week_start, origin_state_id, destination_state_id,
        count(*) AS flights
    FROM flown
    GROUP BY ALL
)
SELECT
    a.*,
    coalesce(b.flights, 0) AS return_flights,
    a.flights / sum(a.flights) OVER (PARTITION BY a.week_start, a.destination_state_id)
        AS arrival_share
FROM flows AS a
LEFT JOIN flows AS b ON b.week_start = a.week_start
    AND b.origin_state_id = a.destination_state_id AND b.destination_state_id = a.origin_state_id
