-- uses: fact_table_names, typed_events, build_sessions, load_employees
SELECT table_name, count(*) FILTER (is_valid AND broken = []) AS row_count,
       count(target_table) - row_count AS rejected_count
FROM fact_table_names LEFT JOIN typed_events ON target_table = table_name
GROUP BY table_name
UNION ALL
SELECT 'sessions', count(user_id), count(*) - count(user_id) FROM build_sessions
UNION ALL
SELECT 'employees', count(*), (SELECT count(*) FROM roster_records) - count(*) FROM load_employees
