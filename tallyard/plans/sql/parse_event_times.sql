-- uses: log_events
SELECT line_id, entry_pos, raw_time, event_time,
       event_time IS NOT NULL AND regexp_matches(raw_time, 'T.*\.\d{1,6}Z$') AS is_standard
FROM log_events
