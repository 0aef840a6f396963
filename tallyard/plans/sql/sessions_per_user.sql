WITH people AS (
    SELECT e.* EXCLUDE (location, created_at), count(*) AS session_count,
           sum(event_count)::BIGINT AS total_events
    FROM sessions LEFT JOIN employees e ON sessions.email = e.email
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY session_count DESC, email NULLS LAST))::INT AS place, *
FROM people
ORDER BY place LIMIT 20
