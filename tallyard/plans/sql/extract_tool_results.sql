-- uses: typed_events
SELECT session_id, user_id, email, "timestamp", tool_name, success, duration_ms,
       decision_source, decision_type, result_size_bytes
FROM typed_events
WHERE target_table = 'tool_results'
