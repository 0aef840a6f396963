-- uses: loadable_events
SELECT target_table AS table_name, timezone('UTC', "timestamp")::DATE AS event_date,
       count(*) AS row_count, count(DISTINCT session_id) AS session_count,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM loadable_events
GROUP BY ALL
