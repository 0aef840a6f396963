-- uses: typed_events
SELECT line_id, entry_pos, entry_id, session_id, user_id, email, organization_id, terminal_type,
       os_type, os_version, host_arch, host_name, service_version, "timestamp"
FROM typed_events
