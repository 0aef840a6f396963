-- uses: typed_events
SELECT session_id, user_id, email, "timestamp", model, error_message, status_code, attempt,
       duration_ms
FROM typed_events
WHERE target_table = 'api_errors'
