-- uses: build_sessions
WITH sides AS (
    SELECT *, 'kept' AS action, 1 AS precedence FROM sessions
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action, 2 AS precedence FROM build_sessions WHERE user_id IS NOT NULL
)
SELECT * EXCLUDE (ended_at, event_count, action, precedence),
       max(ended_at) OVER session AS ended_at,
       (sum(event_count) OVER session)::BIGINT AS event_count,
       if(count(*) OVER session = 2, 'updated', action) AS merge_action
FROM sides
WINDOW session AS (PARTITION BY session_id)
QUALIFY row_number() OVER (session ORDER BY started_at NULLS LAST, precedence) = 1
