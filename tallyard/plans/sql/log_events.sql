-- The decoded events, with their attributes, their fact table and their time.
-- uses: log_entries
WITH events AS (
    SELECT line_id, entry_pos, file_name, entry ->> '$.id' AS entry_id,
           CASE WHEN json_type(entry, '$.timestamp') LIKE '%BIGINT'
                THEN TRY_CAST(entry ->> '$.timestamp' AS BIGINT) END AS entry_ms,
           json_exists(event, '$.body') AS has_body, event ->> '$.body' AS body,
           if(json_type(event, '$.attributes') = 'OBJECT', event -> '$.attributes', '{}')
           AS attributes,
           event -> '$.resource' AS resource,
           event ->> '/attributes/event.timestamp' AS raw_time
    FROM log_entries
    WHERE event IS NOT NULL
)
SELECT *,
       nullif(regexp_extract(
           body, '^assistant\.(api_request|tool_decision|tool_result|user_prompt|api_error)$', 1
       ), '') || 's' AS target_table,
       TRY_CAST(regexp_replace(raw_time, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS local_time,
       TRY_CAST(ltrim(regexp_extract(raw_time, '[+-]\d\d:\d\d$'), '+') AS INTERVAL) AS zone_offset,
       CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d'
                     || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?')
            THEN timezone('UTC', local_time) - coalesce(zone_offset, INTERVAL 0 HOUR)
       END AS event_time
FROM events
