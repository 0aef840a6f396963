-- uses: table_stats, loadable_events, upsert_sessions
WITH changes AS (
    SELECT target_table AS table_name, 'inserted' AS merge_action FROM loadable_events
    UNION ALL SELECT 'sessions', merge_action FROM upsert_sessions
)
SELECT table_name, row_count AS rows_before,
       count(*) FILTER (merge_action = 'inserted') AS rows_inserted,
       count(*) FILTER (merge_action = 'updated') AS rows_updated,
       row_count + rows_inserted AS rows_after
FROM table_stats LEFT JOIN changes USING (table_name)
WHERE table_name <> 'employees'
GROUP BY table_name, row_count
