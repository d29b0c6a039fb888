WITH RECURSIVE links AS (
    SELECT date, origin_airport_id AS a, destination_airport_id AS b FROM flown WHERE a <> b
    UNION SELECT date, destination_airport_id AS a, origin_airport_id AS b FROM flown WHERE a <> b
),
connected(date, airport_id, lower_id) AS (
    SELECT date, a, a FROM links GROUP BY date, a HAVING a < min(b)
    UNION
    SELECT c.date, b, lower_id
    FROM connected AS c JOIN links ON links.date = c.date AND a = airport_id
    WHERE lower_id < b
)
SELECT
    date,
    airport_id,
    min(lower_id) AS component_id,
    count(*) OVER (PARTITION BY date, min(lower_id)) AS component_size
FROM connected
GROUP BY date, airport_id
