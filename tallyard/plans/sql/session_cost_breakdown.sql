-- uses: timed_sessions, dated_requests
SELECT s.session_id, s.user_id, s.minutes AS duration_minutes,
       (SELECT count(*) FROM user_prompts WHERE session_id = s.session_id) AS prompt_count,
       count(r.session_id) AS request_count,
       coalesce(sum(r.tokens), 0)::BIGINT AS total_tokens,
       coalesce(sum(r.cost_usd), 0) AS total_cost,
       (SELECT count(*) FROM tool_decisions
        WHERE session_id = s.session_id AND decision = 'reject') AS tool_rejects,
       (SELECT count(*) FROM tool_results WHERE session_id = s.session_id) AS tool_executions,
       (SELECT count(*) FROM tool_results
        WHERE session_id = s.session_id AND NOT success) AS tool_failures,
       (SELECT count(*) FROM api_errors WHERE session_id = s.session_id) AS error_count
FROM timed_sessions s LEFT JOIN dated_requests r ON r.session_id = s.session_id
GROUP BY s.session_id, s.user_id, s.minutes
