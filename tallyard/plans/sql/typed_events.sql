-- Every event with all typed columns, its errors and the required columns that it leaves null.
-- uses: log_events, validate_events
WITH texts AS (
    SELECT *, map_concat(
                  MAP {'input_tokens': '0', 'output_tokens': '0', 'cache_creation_tokens': '0',
                       'cache_read_tokens': '0', 'cost_usd': '0', 'duration_ms': '0',
                       'prompt_length': '0', 'attempt': '1'},
                  MAP(json_keys(attributes), attributes ->> '$.*')
              ) AS text
    FROM log_events JOIN validate_events USING (line_id, entry_pos)
),
numbers AS (
    SELECT *, MAP(map_keys(text), [
                  CASE WHEN regexp_full_match(value, ' *[+-]?\d+ *') THEN TRY_CAST(value AS INT) END
                  FOR value IN map_values(text)
              ]) AS whole,
           CASE WHEN regexp_full_match(text['cost_usd'],
                                       '(?i) *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *')
                THEN TRY_CAST(text['cost_usd'] AS DOUBLE) END AS cost
    FROM texts
),
typed AS (
    SELECT line_id, entry_pos, file_name, entry_id, body, target_table, is_valid, errors,
           text['session.id'] AS session_id, text['user.id'] AS user_id,
           text['user.email'] AS email, event_time AS "timestamp",
           text['organization.id'] AS organization_id, text['terminal.type'] AS terminal_type,
           resource ->> '/os.type' AS os_type, resource ->> '/os.version' AS os_version,
           resource ->> '/host.arch' AS host_arch, resource ->> '/host.name' AS host_name,
           resource ->> '/service.version' AS service_version,
           text['model'] AS model, whole['input_tokens'] AS input_tokens,
           whole['output_tokens'] AS output_tokens,
           whole['cache_creation_tokens'] AS cache_creation_tokens,
           whole['cache_read_tokens'] AS cache_read_tokens,
           CASE WHEN isfinite(cost) THEN cost END AS cost_usd, whole['duration_ms'] AS duration_ms,
           text['tool_name'] AS tool_name, text['decision'] AS decision, text['source'] AS source,
           coalesce(lower(text['success']) = 'true', false) AS success,
           text['decision_source'] AS decision_source, text['decision_type'] AS decision_type,
           whole['tool_result_size_bytes'] AS result_size_bytes,
           whole['prompt_length'] AS prompt_length, text['error'] AS error_message,
           text['status_code'] AS status_code, whole['attempt'] AS attempt
    FROM numbers
)
SELECT *, list_sort(list_filter([
           if(target_table IS NOT NULL AND session_id IS NULL, 'null_session_id', NULL),
           if(target_table IS NOT NULL AND user_id IS NULL, 'null_user_id', NULL),
           if(target_table IS NOT NULL AND "timestamp" IS NULL, 'null_timestamp', NULL),
           if(target_table = 'api_requests' AND model IS NULL, 'null_model', NULL),
           if(target_table = 'api_requests' AND input_tokens IS NULL, 'null_input_tokens', NULL),
           if(target_table = 'api_requests' AND output_tokens IS NULL, 'null_output_tokens', NULL),
           if(target_table = 'api_requests' AND cost_usd IS NULL, 'null_cost_usd', NULL),
           if(target_table IN ('api_requests', 'tool_results') AND duration_ms IS NULL,
              'null_duration_ms', NULL),
           if(target_table LIKE 'tool%' AND tool_name IS NULL, 'null_tool_name', NULL),
           if(target_table = 'tool_decisions' AND decision IS NULL, 'null_decision', NULL),
           if(target_table = 'user_prompts' AND prompt_length IS NULL, 'null_prompt_length', NULL)
       ], lambda code: code IS NOT NULL)) AS broken
FROM typed
