-- uses: tool_usage_summary
SELECT tool_name, total_executions,
       coalesce(format('{:.1f}%', success_rate * 100), 'N/A') AS success_rate,
       coalesce(format('{:.1f}%', accept_rate * 100), 'N/A') AS accept_rate, avg_duration_ms
FROM tool_usage_summary
ORDER BY total_executions DESC NULLS LAST, tool_name
