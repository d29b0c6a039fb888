SELECT
    line_id,
    cancelled,
    if(regexp_full_match(cancelled, '-?\d{1,9}(\.\d+)?'), try_cast(cancelled AS INTEGER) <> 0, NULL)
        AS is_cancelled
FROM raw_flights
