-- The flights leaving each state per day.
SELECT date, origin_state_id AS state_id, count(*) AS flights FROM fact_flight GROUP BY ALL
