SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'api_requests', count(*) FROM api_requests
UNION ALL SELECT 'tool_decisions', count(*) FROM tool_decisions
UNION ALL SELECT 'tool_results', count(*) FROM tool_results
UNION ALL SELECT 'user_prompts', count(*) FROM user_prompts
UNION ALL SELECT 'api_errors', count(*) FROM api_errors
