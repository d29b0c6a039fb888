WITH members AS (
    SELECT dimension, id, min(id) OVER (PARTITION BY dimension, code_key) AS kept_id
    FROM stored_codes
    UNION ALL
    SELECT 'county', county_id, min(county_id) OVER (PARTITION BY strip_accents(lower(name)))
    FROM dim_county
),
facts AS (
    SELECT
        'fact_flight' AS table_name,
        flight_id AS id,
        date,
        [a.kept_id, flight_number, o.kept_id] AS rest_of_key,
        [
            airline_id, origin_airport_id, origin_state_id,
            destination_airport_id, destination_state_id
        ] AS old_ids,
        [a.kept_id, o.kept_id, os.kept_id, d.kept_id, ds.kept_id] AS new_ids
    FROM fact_flight
    JOIN members AS a ON a.dimension = 'airline' AND a.id = airline_id
    JOIN members AS o ON o.dimension = 'airport' AND o.id = origin_airport_id
    JOIN members AS os ON os.dimension = 'state' AND os.id = origin_state_id
    JOIN members AS d ON d.dimension = 'airport' AND d.id = destination_airport_id
    JOIN members AS ds ON ds.dimension = 'state' AND ds.id = destination_state_id
    UNION ALL
    SELECT
        'fact_case',
        record_id,
        date,
        [s.kept_id, c.kept_id],
        [state_id, county_id],
        [s.kept_id, c.kept_id]
    FROM fact_case
    JOIN members AS s ON s.dimension = 'state' AND s.id = state_id
    JOIN members AS c ON c.dimension = 'county' AND c.id = county_id
),
outcomes AS (
    SELECT 'dim_' || dimension AS table_name, id, kept_id, false AS is_rekeyed FROM members
    UNION ALL
    SELECT table_name, id, kept_id, is_rekeyed
    FROM (
        SELECT 'fact_flight' AS table_name, flight_id AS id FROM fact_flight
        UNION ALL SELECT 'fact_case', record_id FROM fact_case
    )
    LEFT JOIN (
        SELECT
            table_name,
            id,
            max(id) OVER (PARTITION BY table_name, date, rest_of_key) AS kept_id,
            old_ids <> new_ids AS is_rekeyed
        FROM facts
    ) USING (table_name, id)
)
SELECT
    table_name,
    id,
    kept_id,
    CASE
        WHEN kept_id IS NULL THEN 'orphan'
        WHEN kept_id <> id THEN 'superseded'
        WHEN is_rekeyed THEN 'rekeyed'
        ELSE 'kept'
    END AS action
FROM outcomes
