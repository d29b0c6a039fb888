SELECT
    key_kind,
    min(line_no) AS first_line_no,
    arg_min(value, line_no) AS value,
    count(*) AS copies,
    (
        SELECT count(*) FROM used_values AS u
        WHERE u.key_kind = l.key_kind AND u.match_key = l.match_key
    ) AS uses
FROM listed_values AS l
GROUP BY key_kind, match_key
HAVING count(*) > 1
