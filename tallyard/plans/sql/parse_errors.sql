-- uses: log_batches, log_entries
SELECT line_id, -1 AS entry_pos, file_name, 'line' AS stage, line AS raw_text
FROM log_batches WHERE batch IS NULL
UNION ALL
SELECT line_id, entry_pos, file_name, 'entry', NULL
FROM log_entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT line_id, entry_pos, file_name, 'message', message
FROM log_entries WHERE message <> '' AND event IS NULL
