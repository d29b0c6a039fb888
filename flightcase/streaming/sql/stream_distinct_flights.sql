SELECT DISTINCT coalesce(
    COLUMNS(* EXCLUDE (line_id, file_name, origin_city_name, dest_city_name, placeholder)), ''
)
FROM raw_flights
