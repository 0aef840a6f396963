-- uses: log_events
SELECT coalesce(body, '') AS body,
       count(DISTINCT entry_id) + count(*) FILTER (entry_id IS NULL) AS event_count,
       count(*) FILTER (entry_id IS NULL) AS without_id
FROM log_events
GROUP BY 1
