SELECT origin, count(*) AS matches, min(airport_id) AS airport_id
FROM (SELECT DISTINCT origin FROM raw_flights)
JOIN dim_airport ON code COLLATE NOCASE.NOACCENT = coalesce(origin, '')
GROUP BY origin
