-- Every staged flight line: whether it is well-formed, its typed values and its match keys.
SELECT
    line_id,
    file_name,
    regexp_full_match(coalesce(fl_date, ''), '[1-9]\d{3}-\d\d-\d\d')
        AND try_cast(fl_date AS DATE) IS NOT NULL
        AND regexp_full_match(coalesce(mkt_carrier_fl_num, ''), '-?\d{1,9}(\.\d+)?')
        AND regexp_full_match(coalesce(r.cancelled, ''), '(-?\d{1,9}(\.\d+)?)?')
        AND regexp_full_match(coalesce(r.air_time, ''), '(-?\d{1,9}(\.\d+)?)?')
        AND regexp_full_match(coalesce(r.distance, ''), '(-?\d{1,9}(\.\d+)?)?')
        AND length(coalesce(tail_num, '')) <= 10 AS well_formed,
    try_cast(fl_date AS DATE) AS date,
    try_cast(mkt_carrier_fl_num AS INTEGER) AS flight_number,
    coalesce(tail_num, '') AS tail_number,
    try_cast(r.cancelled AS INTEGER) <> 0 AS cancelled,
    coalesce(dup, '') AS dup,
    try_cast(r.distance AS INTEGER) AS distance,
    try_cast(r.air_time AS INTEGER) AS air_time,
    strip_accents(lower(coalesce(mkt_carrier, ''))) AS airline_key,
    strip_accents(lower(coalesce(origin, ''))) AS origin_key,
    strip_accents(lower(coalesce(origin_state_abr, ''))) AS origin_state_key,
    strip_accents(lower(coalesce(dest, ''))) AS dest_key,
    strip_accents(lower(coalesce(dest_state_abr, ''))) AS dest_state_key
FROM raw_flights AS r
