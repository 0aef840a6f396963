-- uses: tool_usage_summary
SELECT (row_number() OVER (ORDER BY total_executions DESC NULLS LAST, tool_name))::INT AS place,
       tool_name, total_executions, success_rate
FROM tool_usage_summary
ORDER BY place LIMIT 15
