-- The flights that are not known to be cancelled.
SELECT
    *,
    date_trunc('month', date)::DATE AS month,
    translate(tail_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS aircraft
FROM fact_flight
WHERE cancelled IS NOT TRUE
