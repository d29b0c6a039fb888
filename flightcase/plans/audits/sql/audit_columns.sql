WITH fields AS (
    SELECT 'raw_flights' AS table_name, column_name, value
    FROM raw_flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (line_id)))
    UNION ALL
    SELECT 'raw_cases', column_name, value
    FROM raw_cases UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (line_id)))
    UNION ALL SELECT 'raw_' || dimension || 's', 'code', code FROM code_lines
    UNION ALL SELECT 'raw_' || dimension || 's', 'description', name FROM code_lines
),
rules AS (
    SELECT table_name, unnest(columns) AS column_name, rule
    FROM (
        VALUES
        ('raw_flights', 'missing', ['fl_date', 'mkt_carrier_fl_num']),
        ('raw_flights', 'bad_date', ['fl_date']),
        ('raw_flights', 'bad_number', ['mkt_carrier_fl_num', 'cancelled', 'air_time', 'distance']),
        ('raw_flights', 'too_long', ['tail_num', 'origin_city_name', 'dest_city_name']),
        ('raw_cases', 'missing', ['date']),
        ('raw_cases', 'bad_date', ['date']),
        ('raw_cases', 'bad_number', ['cases', 'deaths']),
        ('raw_cases', 'too_long', ['county']),
        ('raw_airlines', 'too_long', ['code', 'description']),
        ('raw_airports', 'too_long', ['code', 'description']),
        ('raw_states', 'too_long', ['code', 'description'])
    ) AS listed(table_name, rule, columns)
)
SELECT
    table_name, column_name, rule,
    count(fields.column_name) FILTER (
        CASE rule
            WHEN 'missing' THEN coalesce(value, '') = ''
            WHEN 'bad_date' THEN value <> '' AND NOT (
                regexp_full_match(value, '[1-9]\d{3}-\d\d-\d\d')
                AND try_cast(value AS DATE) IS NOT NULL
            )
            WHEN 'bad_number' THEN NOT regexp_full_match(value, '(-?\d{1,9}(\.\d+)?)?')
            WHEN 'too_long' THEN length(value) > if(column_name = 'tail_num', 10, 255)
        END
    ) AS violations
FROM rules LEFT JOIN fields USING (table_name, column_name)
GROUP BY table_name, column_name, rule
