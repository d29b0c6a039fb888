SELECT
    line_id,
    fl_date,
    if(regexp_full_match(fl_date, '[1-9]\d{3}-\d\d-\d\d'), try_cast(fl_date AS DATE), NULL) AS date
FROM raw_flights
