-- uses: table_stats, ingest_full_refresh
SELECT 'initialise' AS phase, table_name, true AS table_exists, row_count FROM table_stats
UNION ALL SELECT 'reset', table_name, true, row_count FROM ingest_full_refresh
UNION ALL SELECT 'drop', table_name, false, 0 FROM table_stats
UNION ALL SELECT 'recreate', table_name, true, 0 FROM table_stats
