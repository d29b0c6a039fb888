WITH ids AS (SELECT dimension, code_key, min(id) AS id FROM stored_codes GROUP BY ALL)
SELECT
    try_cast(fl_date AS DATE) AS date,
    try_cast(mkt_carrier_fl_num AS INTEGER) AS flight_number,
    tail_num AS tail_number,
    try_cast(f.cancelled AS INTEGER) <> 0 AS cancelled,
    dup = 'Y' AS duplicate,
    try_cast(f.distance AS INTEGER) AS distance,
    try_cast(f.air_time AS INTEGER) AS air_time,
    a.id AS airline_id,
    o.id AS origin_airport_id,
    os.id AS origin_state_id,
    d.id AS destination_airport_id,
    ds.id AS destination_state_id
FROM dropped_flights AS f
JOIN ids AS a ON a.dimension = 'airline' AND a.code_key = strip_accents(lower(mkt_carrier))
JOIN ids AS o ON o.dimension = 'airport' AND o.code_key = strip_accents(lower(origin))
JOIN ids AS os ON os.dimension = 'state' AND os.code_key = strip_accents(lower(origin_state_abr))
JOIN ids AS d ON d.dimension = 'airport' AND d.code_key = strip_accents(lower(dest))
JOIN ids AS ds ON ds.dimension = 'state' AND ds.code_key = strip_accents(lower(dest_state_abr))
WHERE file_path NOT LIKE '%/%/%'
    AND regexp_full_match(fl_date, '[1-9]\d{3}-\d\d-\d\d') AND date IS NOT NULL
    AND regexp_full_match(mkt_carrier_fl_num, '-?\d{1,9}(\.\d+)?')
    AND regexp_full_match(f.cancelled, '(-?\d{1,9}(\.\d+)?)?')
    AND regexp_full_match(f.air_time, '(-?\d{1,9}(\.\d+)?)?')
    AND regexp_full_match(f.distance, '(-?\d{1,9}(\.\d+)?)?')
    AND length(tail_num) <= 10
