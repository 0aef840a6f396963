-- uses: timed_sessions
SELECT count(*) AS total_sessions,
       coalesce(avg(event_count) FILTER (minutes > 0), 0) AS avg_events_per_session,
       coalesce(avg(minutes) FILTER (minutes > 0), 0) AS avg_duration_minutes,
       coalesce(median(minutes) FILTER (minutes > 0), 0) AS median_duration_minutes
FROM timed_sessions
