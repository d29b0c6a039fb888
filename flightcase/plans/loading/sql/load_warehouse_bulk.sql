SELECT
    'fact_flight' AS table_name,
    count(*) AS row_count,
    (SELECT count(*) FROM flight_lines WHERE NOT well_formed) AS malformed_lines,
    (SELECT count(*) FROM flight_lines WHERE well_formed) - count(DISTINCT line_id)
        AS unmatched_lines,
    coalesce(sum(distance), 0)::BIGINT AS measure_sum
FROM listed_flights
UNION ALL
SELECT
    'fact_case',
    count(*),
    (SELECT count(*) FROM case_lines WHERE NOT well_formed),
    (SELECT count(*) FROM case_lines WHERE well_formed) - count(DISTINCT line_id),
    coalesce(sum(cases), 0)::BIGINT
FROM listed_cases
UNION ALL SELECT 'dim_county', count(DISTINCT county_key), 0, 0, 0 FROM case_lines WHERE well_formed
UNION ALL SELECT 'dim_airline', count(*), 0, 0, 0 FROM raw_airlines
UNION ALL SELECT 'dim_airport', count(*), 0, 0, 0 FROM raw_airports
UNION ALL SELECT 'dim_state', count(*), 0, 0, 0 FROM raw_states
