SELECT
    state_id,
    (t.date - d.date)::INTEGER AS lag_days,
    count(*) AS pairs,
    CASE WHEN count(DISTINCT flights) > 1 AND count(DISTINCT cases - previous_cases) > 1
        THEN corr(flights, cases - previous_cases) END AS correlation
FROM state_departures AS d JOIN state_totals AS t USING (state_id) JOIN dim_state USING (state_id)
WHERE t.date - d.date IN (0, 7, 14, 21, 28) AND previous_cases IS NOT NULL
GROUP BY ALL
