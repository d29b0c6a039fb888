WITH checks(table_name, column_name, dimension) AS (
    VALUES
    ('fact_flight', 'airline_id', 'airline'),
    ('fact_flight', 'origin_airport_id', 'airport'),
    ('fact_flight', 'destination_airport_id', 'airport'),
    ('fact_flight', 'origin_state_id', 'state'),
    ('fact_flight', 'destination_state_id', 'state'),
    ('fact_case', 'state_id', 'state'),
    ('fact_case', 'county_id', 'county')
),
used AS (
    SELECT column_name, id
    FROM fact_flight UNPIVOT (id FOR column_name IN (COLUMNS('(airline|airport|state)_id')))
    UNION ALL
    SELECT column_name, id FROM fact_case UNPIVOT (id FOR column_name IN (state_id, county_id))
),
known AS (
    SELECT dimension, id, name FROM stored_codes UNION ALL SELECT 'county', * FROM dim_county
)
SELECT
    table_name,
    column_name,
    count(id) AS row_count,
    count(id) FILTER (name IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (name IS NULL) AS orphan_ids
FROM checks LEFT JOIN used USING (column_name) LEFT JOIN known USING (dimension, id)
GROUP BY ALL
