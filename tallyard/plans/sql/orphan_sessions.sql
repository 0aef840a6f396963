SELECT session_id, user_id, email, started_at, event_count
FROM sessions
WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM employees)
