-- uses: topic_lines AS telemetry_lines
-- uses: stored_events, loadable_events, upsert_sessions, quarantine_events, parse_errors
WITH stored AS (
    SELECT table_name, "timestamp" AS first_at, "timestamp" AS ended_at, 1 AS events
    FROM stored_events
    UNION ALL SELECT target_table, "timestamp", "timestamp", 1 FROM loadable_events
    UNION ALL SELECT 'sessions', started_at, ended_at, coalesce(event_count, 0) FROM upsert_sessions
)
SELECT table_name, timezone('UTC', first_at)::DATE AS event_date, count(*) AS row_count,
       sum(events)::BIGINT AS event_count, max(ended_at) AS last_at
FROM stored
GROUP BY ALL
UNION ALL
SELECT 'quarantine', NULL, count(*) + (SELECT count(*) FROM parse_errors), count(*), NULL
FROM quarantine_events
