WITH lines AS (
    SELECT *, line_id IN (SELECT line_id FROM listed_flights) AS loadable FROM flight_lines
)
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (loadable) AS rows_stored,
    count(*) FILTER (loadable) AS lines_stored,
    coalesce(sum(distance) FILTER (loadable), 0)::BIGINT AS total_distance
FROM lines
GROUP BY file_name
