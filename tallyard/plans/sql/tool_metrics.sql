SELECT (SELECT count(*) FROM tool_decisions) AS total_tool_decisions,
       count(*) AS total_tool_executions,
       (SELECT coalesce(avg((decision = 'accept')::INT), 0) FROM tool_decisions)
       AS overall_accept_rate,
       coalesce(avg(success::INT), 0) AS overall_success_rate,
       coalesce(avg(duration_ms), 0) AS avg_tool_duration_ms
FROM tool_results
