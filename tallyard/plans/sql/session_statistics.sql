-- uses: timed_sessions
SELECT count(*) AS total_sessions,
       coalesce(avg(event_count), 0) AS avg_events_per_session,
       coalesce(avg(minutes), 0) AS avg_duration_minutes,
       coalesce(max(minutes), 0) AS max_duration_minutes,
       coalesce(median(event_count::DOUBLE), 0) AS median_events
FROM timed_sessions
WHERE minutes IS NOT NULL
