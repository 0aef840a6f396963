-- uses: validation_summary, table_stats, ingest_full_refresh
WITH outcomes AS (
    SELECT table_name, (SELECT invalid_records FROM validation_summary) AS invalid_events,
           stored.row_count AS if_failed, refreshed.row_count AS if_loaded
    FROM table_stats stored JOIN ingest_full_refresh refreshed USING (table_name)
)
SELECT table_name, if(invalid_events > 0, 'failed', 'loaded') AS status, invalid_events,
       if(invalid_events > 0, if_failed, if_loaded) AS row_count
FROM outcomes
