SELECT tool_name, count(*) AS total_executions, count(*) FILTER (success) AS successes,
       avg(duration_ms) AS avg_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_duration_ms
FROM tool_results
GROUP BY ALL
