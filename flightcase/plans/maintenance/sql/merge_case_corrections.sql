WITH known AS (
    SELECT strip_accents(lower(name)) AS county_key, min(county_id) AS county_id
    FROM dim_county
    GROUP BY ALL
),
counties AS (
    SELECT * FROM known
    UNION ALL
    SELECT
        county_key,
        (SELECT coalesce(max(county_id), 0) FROM dim_county)
            + row_number() OVER (ORDER BY min(line_id))
    FROM usable_cases ANTI JOIN known USING (county_key)
    GROUP BY county_key
),
latest AS (
    SELECT * FROM usable_cases JOIN counties USING (county_key)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY date, state_id, county_id)
)
SELECT
    date, state_id, county_id,
    coalesce(l.cases, s.cases) AS cases,
    coalesce(l.deaths, s.deaths) AS deaths,
    CASE
        WHEN record_id IS NULL THEN 'inserted'
        WHEN l.cases <> s.cases OR l.deaths <> s.deaths THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM county_days AS s FULL JOIN latest AS l USING (date, state_id, county_id)
