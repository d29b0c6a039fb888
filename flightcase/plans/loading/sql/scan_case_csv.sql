SELECT *, date IS NOT NULL AND cases IS NOT NULL AND deaths IS NOT NULL AS well_formed
FROM (
    SELECT
        file_path,
        if(regexp_full_match(fields[1], '[1-9]\d{3}-\d\d-\d\d'), try_cast(fields[1] AS DATE), NULL)
            AS date,
        fields[2] AS county,
        fields[3] AS state,
        fields[4] AS fips,
        CASE WHEN regexp_full_match(fields[5], '(-?\d{1,9}(\.\d+)?)?')
            THEN coalesce(try_cast(fields[5] AS INTEGER), 0) END AS cases,
        CASE WHEN regexp_full_match(fields[6], '(-?\d{1,9}(\.\d+)?)?')
            THEN coalesce(try_cast(fields[6] AS INTEGER), 0) END AS deaths
    FROM dropped_fields
    WHERE starts_with(file_path, 'cases/') AND len(fields) = 6
)
