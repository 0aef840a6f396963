-- uses: roster_records, build_sessions
SELECT *, count(*) AS row_count
FROM (
    SELECT 'employees' AS table_name, email AS key_value FROM roster_records WHERE is_complete
    UNION ALL SELECT 'sessions', session_id FROM sessions
    UNION ALL SELECT 'sessions', session_id FROM build_sessions
)
GROUP BY table_name, key_value
HAVING count(*) > 1
