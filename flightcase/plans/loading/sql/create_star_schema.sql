SELECT
    table_name,
    column_name,
    ordinal_position::INTEGER AS column_position,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END
        AS data_type
FROM information_schema.columns
WHERE table_name IN
    ('dim_airline', 'dim_airport', 'dim_state', 'dim_county', 'fact_flight', 'fact_case')
