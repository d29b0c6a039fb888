SELECT
    a.state_id,
    a.county_id,
    b.date + 1 AS gap_start,
    a.date - 1 AS gap_end,
    (a.date - b.date - 1)::INTEGER AS missing_days,
    b.cases AS cases_before,
    a.cases AS cases_after
FROM county_days AS a
ASOF JOIN county_days AS b
    ON b.state_id = a.state_id AND b.county_id = a.county_id AND a.date > b.date
WHERE a.date - b.date > 1
