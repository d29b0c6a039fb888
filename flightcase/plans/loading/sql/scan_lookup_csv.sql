SELECT file_path, fields[1] AS code, fields[2] AS description
FROM dropped_fields
WHERE starts_with(file_path, 'lookups/') AND len(fields) = 2
