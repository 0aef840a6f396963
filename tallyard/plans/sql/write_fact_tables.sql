-- uses: stored_events
SELECT table_name, timezone('UTC', "timestamp")::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT session_id) AS session_count
FROM stored_events
GROUP BY ALL
