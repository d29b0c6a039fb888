SELECT
    flight_id,
    f.date,
    o.date AS origin_report_date,
    o.cases AS origin_cases,
    d.date AS destination_report_date,
    d.cases AS destination_cases
FROM fact_flight AS f
ASOF LEFT JOIN state_totals AS o ON o.state_id = origin_state_id AND f.date >= o.date
ASOF LEFT JOIN state_totals AS d ON d.state_id = destination_state_id AND f.date >= d.date
