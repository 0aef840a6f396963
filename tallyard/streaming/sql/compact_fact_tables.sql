-- uses: stored_events, loadable_events
SELECT table_name, timezone('UTC', "timestamp")::DATE AS event_date,
       count(*) AS row_count, count(DISTINCT session_id) AS session_count,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM (SELECT table_name, session_id, "timestamp" FROM stored_events
      UNION ALL SELECT target_table, session_id, "timestamp" FROM loadable_events)
GROUP BY ALL
