SELECT
    line_id,
    dup,
    coalesce(dup COLLATE NOCASE.NOACCENT = 'Y', false) AS bulk_duplicate,
    coalesce(dup = 'Y', false) AS strict_duplicate
FROM raw_flights
