WITH records(report, line_no, fields) AS (
    VALUES
    ('airlines', 1, ['Name', 'number_of_flights']),
    ('airports', 1, ['Code', 'Name', 'number_of_flights_departing']),
    ('days', 1, ['date', 'flights_per_day']),
    ('airtime', 1, ['average_airtime']),
    ('miles', 1, ['total_miles'])
    UNION ALL
    SELECT
        'airlines', 1 + row_number() OVER (ORDER BY count(*) DESC, airline_id),
        [name, count(*)::VARCHAR]
    FROM fact_flight JOIN dim_airline USING (airline_id)
    GROUP BY airline_id, name
    UNION ALL
    SELECT
        'airports', 1 + row_number() OVER (ORDER BY count(*) DESC, airport_id),
        [code, name, count(*)::VARCHAR]
    FROM fact_flight JOIN dim_airport ON airport_id = origin_airport_id
    GROUP BY airport_id, code, name
    UNION ALL
    SELECT
        'days', 1 + row_number() OVER (ORDER BY count(*) DESC, date),
        [date::VARCHAR, count(*)::VARCHAR]
    FROM fact_flight
    GROUP BY date
    UNION ALL SELECT 'airtime', 2, [avg(air_time)::DECIMAL(14, 4)::VARCHAR] FROM fact_flight
    UNION ALL SELECT 'miles', 2, [sum(distance)::VARCHAR] FROM fact_flight
)
SELECT
    report,
    line_no,
    array_to_string([
        if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
        FOR f IN fields
    ], ',') AS line_text
FROM records
