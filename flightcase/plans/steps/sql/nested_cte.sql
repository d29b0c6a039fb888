SELECT
    month,
    state_id,
    sum(arrivals)::BIGINT AS arrivals,
    (
        SELECT arg_max(deaths, t.date) FROM state_totals AS t
        WHERE t.state_id = a.state_id AND date_trunc('month', t.date) = month
    ) AS deaths
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM state_arrivals) AS a
GROUP BY month, state_id
