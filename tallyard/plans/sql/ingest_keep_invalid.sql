-- uses: fact_table_names, typed_events, load_employees
WITH all_sessions AS (
    SELECT first(user_id ORDER BY "timestamp" NULLS LAST, entry_id NULLS LAST) AS user_id,
           bool_and(is_valid) AS is_valid
    FROM typed_events
    WHERE session_id <> ''
    GROUP BY session_id
)
SELECT table_name, count(target_table) AS row_count, count(*) FILTER (NOT is_valid) AS from_invalid
FROM fact_table_names LEFT JOIN typed_events ON target_table = table_name AND broken = []
GROUP BY table_name
UNION ALL
SELECT 'sessions', count(*), count(*) FILTER (NOT is_valid)
FROM all_sessions WHERE user_id IS NOT NULL
UNION ALL
SELECT 'employees', count(*), 0 FROM load_employees
