WITH sources AS (
    SELECT
        f.date, destination_state_id, origin_state_id,
        count(*) AS flights,
        sum(greatest(coalesce(cases - previous_cases, 0), 0)) AS weight
    FROM flown AS f
    LEFT JOIN state_totals AS t ON t.state_id = origin_state_id AND t.date = f.date
    WHERE origin_state_id <> destination_state_id
    GROUP BY ALL
)
SELECT
    date,
    destination_state_id,
    sum(flights)::BIGINT AS arrivals,
    sum(weight)::BIGINT AS exposure,
    first(origin_state_id ORDER BY weight DESC, origin_state_id) FILTER (weight > 0)
        AS top_origin_state_id
FROM sources
GROUP BY ALL
