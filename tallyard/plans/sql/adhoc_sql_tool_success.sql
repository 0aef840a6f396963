-- uses: tool_result_stats
SELECT tool_name, total_executions AS executions, successes / total_executions AS success_rate,
       avg_duration_ms
FROM tool_result_stats
ORDER BY executions DESC, tool_name
