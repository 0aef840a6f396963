-- The columns that all five fact tables share.
SELECT 'api_requests' AS table_name, session_id, email, "timestamp" FROM api_requests
UNION ALL SELECT 'tool_decisions', session_id, email, "timestamp" FROM tool_decisions
UNION ALL SELECT 'tool_results', session_id, email, "timestamp" FROM tool_results
UNION ALL SELECT 'user_prompts', session_id, email, "timestamp" FROM user_prompts
UNION ALL SELECT 'api_errors', session_id, email, "timestamp" FROM api_errors
