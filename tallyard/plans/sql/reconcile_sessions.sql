-- uses: stored_events
SELECT f.session_id, count(*) AS fact_rows, min("timestamp") AS first_at,
       max("timestamp") AS last_at, event_count::BIGINT AS event_count, started_at, ended_at,
       CASE WHEN count(s.session_id) = 0 THEN 'missing_session'
            WHEN count(*) FILTER ("timestamp" BETWEEN started_at AND ended_at) < count(*)
                THEN 'facts_outside_span'
            WHEN coalesce(s.event_count, 0) < count(*) THEN 'too_few_events'
       END AS problem
FROM stored_events f LEFT JOIN sessions s ON f.session_id = s.session_id
WHERE f.session_id <> ''
GROUP BY f.session_id, s.event_count, started_at, ended_at
HAVING problem IS NOT NULL
