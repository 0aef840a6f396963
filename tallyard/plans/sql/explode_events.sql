-- uses: log_events
SELECT line_id, entry_pos, entry_id, entry_ms, body,
       attributes ->> '/session.id' AS session_id, attributes ->> '/user.email' AS email,
       resource ->> '/service.version' AS service_version,
       len(json_keys(attributes))::INT AS attribute_count
FROM log_events
