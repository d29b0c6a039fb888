WITH RECURSIVE links AS (
    SELECT DISTINCT month, origin_airport_id AS a, destination_airport_id AS b FROM flown
),
shortest(month, a, b, legs) USING KEY (month, a, b) AS (
    SELECT DISTINCT month, a, a, 0 FROM links
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT s.month, s.a, links.b, s.legs + 1
        FROM shortest AS s JOIN links ON links.month = s.month AND links.a = s.b
    ) ANTI JOIN recurring.shortest USING (month, a, b)
)
SELECT month, a AS origin_airport_id, legs, count(*) AS airports
FROM shortest
WHERE legs > 0
GROUP BY ALL
