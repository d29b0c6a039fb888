WITH keyed(table_name, id, "natural") AS (
    SELECT 'dim_' || dimension, id::VARCHAR, code_key FROM stored_codes
    UNION ALL SELECT 'dim_county', county_id::VARCHAR, strip_accents(lower(name)) FROM dim_county
    UNION ALL
    SELECT
        'fact_flight', flight_id::VARCHAR,
        concat_ws('/', date, airline_id, flight_number, origin_airport_id)
    FROM fact_flight
    UNION ALL
    SELECT 'fact_case', record_id::VARCHAR, concat_ws('/', date, state_id, county_id) FROM fact_case
),
counted AS (
    SELECT table_name, key_kind, count(*) AS copies
    FROM keyed UNPIVOT (value FOR key_kind IN (id, "natural"))
    GROUP BY table_name, key_kind, value
),
checks AS (
    SELECT table_name, unnest(['id', 'natural']) AS key_kind
    FROM unnest(
        ['dim_airline', 'dim_airport', 'dim_state', 'dim_county', 'fact_flight', 'fact_case']
    ) AS listed(table_name)
)
SELECT
    table_name,
    key_kind,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(max(copies), 0) AS most_copies
FROM checks LEFT JOIN counted USING (table_name, key_kind)
GROUP BY ALL
