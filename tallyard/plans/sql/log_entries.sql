-- The elements of each batch. "event" is the message as JSON if it is an object.
-- uses: log_batches
WITH elements AS (
    SELECT line_id, file_name, (generate_subscripts(entries, 1) - 1)::INT AS entry_pos,
           unnest(entries) AS entry
    FROM (SELECT line_id, file_name, json_extract(batch, '$.logEvents[*]') AS entries
          FROM log_batches)
),
messages AS (SELECT *, entry ->> '$.message' AS message FROM elements)
SELECT *, CASE WHEN json_type(TRY_CAST(message AS JSON)) = 'OBJECT' THEN message::JSON END AS event
FROM messages
