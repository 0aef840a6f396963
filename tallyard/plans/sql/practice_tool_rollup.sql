SELECT practice, tool_name, grouping(tool_name) = 1 AS is_subtotal, count(*) AS usage_count,
       avg(duration_ms) AS avg_duration_ms
FROM tool_results LEFT JOIN employees USING (email)
GROUP BY GROUPING SETS ((practice, tool_name), (practice))
