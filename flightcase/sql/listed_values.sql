-- Each code and state name that the code lists offer.
SELECT dimension || '_code' AS key_kind, line_no, code AS value, code_key AS match_key
FROM code_lines
UNION ALL
SELECT 'state_name', line_no, name, name_key FROM code_lines WHERE dimension = 'state'
