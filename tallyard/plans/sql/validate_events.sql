-- uses: log_events, numeric_attributes
WITH required(target_table, keys) AS (
    VALUES ('api_requests', ['model', 'input_tokens', 'output_tokens', 'cost_usd', 'duration_ms']),
           ('tool_decisions', ['tool_name', 'decision']),
           ('tool_results', ['tool_name', 'success', 'duration_ms']),
           ('user_prompts', ['prompt_length']),
           ('api_errors', ['error'])
),
expected AS (
    SELECT line_id, entry_pos, attributes,
           unnest(['session.id', 'user.id', 'event.timestamp'] || keys) AS attribute
    FROM log_events JOIN required USING (target_table)
),
codes AS (
    SELECT line_id, entry_pos, 'missing_body' AS code FROM log_events WHERE NOT has_body
    UNION ALL
    SELECT line_id, entry_pos, 'missing_' || attribute
    FROM expected WHERE NOT list_contains(json_keys(attributes), attribute)
    UNION ALL
    SELECT line_id, entry_pos, 'invalid_' || attribute FROM numeric_attributes WHERE NOT is_number
)
SELECT line_id, entry_pos, count(code) = 0 AS is_valid,
       coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS errors
FROM log_events LEFT JOIN codes USING (line_id, entry_pos)
GROUP BY line_id, entry_pos
