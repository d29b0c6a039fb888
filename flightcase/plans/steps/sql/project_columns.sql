SELECT 'flights' AS source, * EXCLUDE (file_name, origin_city_name, dest_city_name, placeholder)
FROM raw_flights
UNION ALL BY NAME
SELECT 'cases' AS source, * EXCLUDE (file_name, fips) FROM raw_cases
