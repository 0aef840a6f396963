-- uses: log_events
SELECT coalesce(body, '') AS body, target_table, count(*) AS event_count
FROM log_events
GROUP BY 1, 2
ORDER BY 3 DESC, 1
