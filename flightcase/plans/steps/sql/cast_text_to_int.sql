SELECT
    line_id,
    distance,
    if(regexp_full_match(distance, '-?\d{1,9}(\.\d+)?'), try_cast(distance AS INTEGER), NULL)
        AS miles
FROM raw_flights
