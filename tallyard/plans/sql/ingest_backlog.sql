-- uses: loadable_events
WITH dealt AS (
    SELECT file_name,
           (row_number() OVER (ORDER BY file_name) - 1)
           // least((count(*) OVER () + 2) // 3, 2000) AS delivery
    FROM (SELECT DISTINCT file_name FROM telemetry_lines)
)
SELECT min(file_name) AS first_file, max(file_name) AS last_file,
       count(DISTINCT file_name) AS file_count,
       count(*) FILTER (target_table = 'api_requests') AS api_requests,
       count(*) FILTER (target_table = 'tool_decisions') AS tool_decisions,
       count(*) FILTER (target_table = 'tool_results') AS tool_results,
       count(*) FILTER (target_table = 'user_prompts') AS user_prompts,
       count(*) FILTER (target_table = 'api_errors') AS api_errors
FROM dealt LEFT JOIN loadable_events USING (file_name)
GROUP BY delivery
ORDER BY first_file
