-- The flights bound for each state per day.
SELECT date, destination_state_id AS state_id, count(*) AS arrivals FROM fact_flight GROUP BY ALL
