-- The roster's records, with their fields unquoted and empty fields as null.
WITH split AS (
    SELECT [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM roster_lines
    WHERE regexp_matches(line, '[^ \t\n\r\f\v]')
      AND line <> 'email,full_name,practice,level,location'
)
SELECT fields[1] AS email, fields[2] AS full_name, fields[3] AS practice, fields[4] AS level,
       fields[5] AS location, len(fields) = 5 AS has_five_fields,
       has_five_fields AND list_count(fields) = 5 AS is_complete
FROM split
