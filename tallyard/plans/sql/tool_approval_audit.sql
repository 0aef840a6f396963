WITH pairs AS (
    SELECT tool_name, coalesce(accepted, 0) AS a, coalesce(ran, 0) AS r
    FROM (SELECT session_id, tool_name, count(*) FILTER (decision = 'accept') AS accepted
          FROM tool_decisions GROUP BY ALL)
    FULL JOIN (SELECT session_id, tool_name, count(*) AS ran FROM tool_results GROUP BY ALL)
    USING (session_id, tool_name)
)
SELECT tool_name, sum(a)::BIGINT AS accepts, sum(r)::BIGINT AS executions,
       sum(greatest(a - r, 0))::BIGINT AS missing_results,
       sum(greatest(r - a, 0))::BIGINT AS unapproved_runs,
       count(*) FILTER (a <> r) AS mismatched_sessions
FROM pairs
GROUP BY ALL
