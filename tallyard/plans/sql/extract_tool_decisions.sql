-- uses: typed_events
SELECT session_id, user_id, email, "timestamp", tool_name, decision, source
FROM typed_events
WHERE target_table = 'tool_decisions'
