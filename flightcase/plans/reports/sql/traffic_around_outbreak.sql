WITH outbreaks AS (
    SELECT state_id, name, min(date) AS outbreak_date
    FROM state_totals JOIN dim_state USING (state_id)
    WHERE cases >= 100
    GROUP BY ALL
)
SELECT
    state_id, name, outbreak_date,
    count(*) FILTER (date BETWEEN outbreak_date - 28 AND outbreak_date - 1) AS flights_before,
    count(*) FILTER (date BETWEEN outbreak_date AND outbreak_date + 27) AS flights_after,
    flights_after / nullif(flights_before, 0) AS traffic_ratio
FROM outbreaks LEFT JOIN flown ON origin_state_id = state_id
GROUP BY state_id, name, outbreak_date
