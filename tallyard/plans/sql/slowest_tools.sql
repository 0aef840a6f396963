-- uses: tool_usage_summary
SELECT (row_number() OVER (ORDER BY avg_duration_ms DESC NULLS LAST, tool_name))::INT AS place,
       tool_name, avg_duration_ms, total_executions
FROM tool_usage_summary
ORDER BY place LIMIT 15
