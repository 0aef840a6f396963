-- uses: stored_events
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour_start,
       count(*) FILTER (table_name = 'api_requests') AS request_count,
       count(*) FILTER (table_name = 'api_errors') AS error_count,
       error_count / nullif(request_count, 0) AS error_rate
FROM stored_events
WHERE table_name IN ('api_requests', 'api_errors')
GROUP BY 1
