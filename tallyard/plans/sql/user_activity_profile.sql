-- uses: dated_requests
SELECT e.email, e.practice,
       (SELECT count(*) FROM sessions WHERE email = e.email) AS session_count,
       (SELECT count(*) FROM user_prompts WHERE email = e.email) AS prompt_count,
       count(r.email) AS request_count,
       (SELECT count(*) FROM tool_results WHERE email = e.email) AS tool_executions,
       (SELECT count(*) FROM api_errors WHERE email = e.email) AS error_count,
       coalesce(sum(r.tokens), 0)::BIGINT AS total_tokens,
       coalesce(sum(r.cost_usd), 0) AS total_cost,
       count(DISTINCT r.date) AS active_days,
       max(r."timestamp") AS last_request_at,
       (SELECT model FROM api_requests WHERE email = e.email
        GROUP BY model ORDER BY count(*) DESC, model LIMIT 1) AS top_model
FROM employees e LEFT JOIN dated_requests r ON r.email = e.email
GROUP BY e.email, e.practice
