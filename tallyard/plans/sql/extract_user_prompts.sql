-- uses: typed_events
SELECT session_id, user_id, email, "timestamp", prompt_length
FROM typed_events
WHERE target_table = 'user_prompts'
