-- uses: typed_events
SELECT session_id, user_id, email, organization_id, terminal_type, os_type, os_version, host_arch,
       host_name, service_version, min("timestamp") OVER session AS started_at,
       max("timestamp") OVER session AS ended_at, count(*) OVER session AS event_count
FROM typed_events
WHERE is_valid AND session_id <> ''
WINDOW session AS (PARTITION BY session_id)
QUALIFY row_number() OVER (session ORDER BY "timestamp" NULLS LAST, entry_id NULLS LAST) = 1
