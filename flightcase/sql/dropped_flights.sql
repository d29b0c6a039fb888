-- The complete lines of all dropped flight files, subfolders included.
SELECT
    file_path,
    fields[1] AS fl_date,
    fields[2] AS mkt_carrier,
    fields[3] AS mkt_carrier_fl_num,
    fields[4] AS tail_num,
    fields[5] AS origin,
    fields[6] AS origin_city_name,
    fields[7] AS origin_state_abr,
    fields[8] AS dest,
    fields[9] AS dest_city_name,
    fields[10] AS dest_state_abr,
    fields[11] AS cancelled,
    fields[12] AS dup,
    fields[13] AS air_time,
    fields[14] AS distance,
    fields[15] AS placeholder
FROM dropped_fields
WHERE starts_with(file_path, 'flights/') AND len(fields) = 15
