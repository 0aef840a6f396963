-- uses: typed_events
SELECT session_id, user_id, email, "timestamp", model, input_tokens, output_tokens,
       cache_creation_tokens, cache_read_tokens, cost_usd, duration_ms
FROM typed_events
WHERE target_table = 'api_requests'
