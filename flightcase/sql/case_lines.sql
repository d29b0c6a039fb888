-- Every staged case line: whether it is well-formed, its typed values and its match keys.
SELECT
    line_id,
    file_name,
    regexp_full_match(coalesce(r.date, ''), '[1-9]\d{3}-\d\d-\d\d')
        AND try_cast(r.date AS DATE) IS NOT NULL
        AND regexp_full_match(coalesce(r.cases, ''), '(-?\d{1,9}(\.\d+)?)?')
        AND regexp_full_match(coalesce(r.deaths, ''), '(-?\d{1,9}(\.\d+)?)?') AS well_formed,
    try_cast(r.date AS DATE) AS date,
    coalesce(r.county, '') AS county,
    coalesce(try_cast(r.cases AS INTEGER), 0) AS cases,
    coalesce(try_cast(r.deaths AS INTEGER), 0) AS deaths,
    strip_accents(lower(coalesce(r.county, ''))) AS county_key,
    strip_accents(lower(coalesce(state, ''))) AS state_key
FROM raw_cases AS r
