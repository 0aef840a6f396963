-- A peak begins at a session's start or at midnight, so count the sessions open at each of those.
WITH spans AS (
    SELECT timezone('UTC', started_at) AS opens, timezone('UTC', ended_at) AS closes
    FROM sessions
    WHERE ended_at >= started_at
),
instants AS (
    SELECT opens AS instant FROM spans
    UNION
    SELECT unnest(generate_series(opens::DATE, closes::DATE, INTERVAL 1 DAY)) FROM spans
),
levels AS (
    SELECT instant, count(*) AS level, count(*) FILTER (opens = instant) AS started
    FROM instants JOIN spans ON instant BETWEEN opens AND closes
    GROUP BY instant
)
SELECT instant::DATE AS date, sum(started)::BIGINT AS sessions_started, max(level) AS peak_sessions,
       timezone('UTC', first(instant ORDER BY level DESC, instant)) AS peak_at
FROM levels
GROUP BY ALL
