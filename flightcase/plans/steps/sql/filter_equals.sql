SELECT *
FROM dim_airport
WHERE code COLLATE NOCASE.NOACCENT = (SELECT arg_min(code, airport_id) FROM dim_airport)
