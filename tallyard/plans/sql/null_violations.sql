-- uses: typed_events, build_sessions, roster_records
WITH required(table_name, names) AS (
    VALUES ('employees', ['email', 'full_name', 'practice', 'level', 'location']),
           ('sessions', ['session_id', 'user_id']),
           ('api_requests', ['session_id', 'user_id', 'timestamp', 'model', 'input_tokens',
                             'output_tokens', 'cost_usd', 'duration_ms']),
           ('tool_decisions', ['session_id', 'user_id', 'timestamp', 'tool_name', 'decision']),
           ('tool_results', ['session_id', 'user_id', 'timestamp', 'tool_name', 'success',
                             'duration_ms']),
           ('user_prompts', ['session_id', 'user_id', 'timestamp', 'prompt_length']),
           ('api_errors', ['session_id', 'user_id', 'timestamp'])
),
checked AS (
    SELECT target_table AS table_name, to_json(e) AS document FROM typed_events e WHERE is_valid
    UNION ALL SELECT 'sessions', to_json(s) FROM build_sessions s
    UNION ALL SELECT 'employees', to_json(r) FROM roster_records r WHERE has_five_fields
)
SELECT table_name, column_name, count(document) AS checked_rows,
       count(document) - count(document ->> ('/' || column_name)) AS null_count
FROM (SELECT table_name, unnest(names) AS column_name FROM required)
LEFT JOIN checked USING (table_name)
GROUP BY ALL
