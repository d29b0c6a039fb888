WITH lines AS (
    SELECT
        'flights' AS source, file_name, well_formed,
        line_id IN (SELECT line_id FROM listed_flights) AS loadable
    FROM flight_lines
    UNION ALL
    SELECT 'cases', file_name, well_formed, line_id IN (SELECT line_id FROM listed_cases)
    FROM case_lines
)
SELECT
    source,
    file_name,
    count(*) AS line_count,
    count(*) FILTER (NOT well_formed) AS malformed_lines,
    count(*) FILTER (well_formed AND NOT loadable) AS unmatched_lines,
    if(bool_and(loadable), 'loaded', 'refused') AS status,
    if(bool_and(loadable), count(*), 0) AS rows_loaded
FROM lines
GROUP BY source, file_name
