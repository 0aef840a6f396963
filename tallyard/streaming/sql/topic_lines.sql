-- The usage topic's records as log lines. A value that is not UTF-8 is a line that cannot parse.
SELECT row_number() OVER () AS line_id, topic || '-' || "partition" AS file_name,
       coalesce(try(decode(value)), 'not UTF-8') AS line
FROM broker_records
WHERE topic = 'usage-logs' AND value IS NOT NULL
