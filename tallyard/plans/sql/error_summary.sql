SELECT status_code, error_message, sum(errors)::BIGINT AS error_count, count(*) AS affected_sessions
FROM (SELECT status_code, error_message, session_id, count(*) AS errors
      FROM api_errors GROUP BY ALL)
GROUP BY ALL
ORDER BY error_count DESC, status_code NULLS LAST, error_message NULLS LAST
