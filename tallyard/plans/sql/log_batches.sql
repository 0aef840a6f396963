-- Non-blank log lines. "batch" is the line as JSON if it is a batch, and null otherwise.
WITH parsed AS (
    SELECT *, TRY_CAST(trim(line, E' \t\n\r\f' || chr(11)) AS JSON) AS document
    FROM telemetry_lines
    WHERE regexp_matches(line, '[^ \t\n\r\f\v]')
)
SELECT line_id, file_name, line,
       CASE WHEN json_type(document) = 'OBJECT'
             AND coalesce(json_type(document, '$.logEvents'), 'NULL') IN ('ARRAY', 'NULL')
            THEN document END AS batch
FROM parsed
