-- uses: tool_decision_stats, tool_result_stats
SELECT *, accepts / total_decisions AS accept_rate, successes / total_executions AS success_rate
FROM tool_decision_stats FULL JOIN tool_result_stats USING (tool_name)
ORDER BY total_executions DESC NULLS LAST, tool_name
