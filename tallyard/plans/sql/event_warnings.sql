-- uses: log_events, parse_event_times, numeric_attributes
SELECT line_id, entry_pos, 'event.timestamp' AS attribute, 'nonstandard_timestamp' AS warning,
       t.raw_time AS raw_value
FROM log_events JOIN parse_event_times t USING (line_id, entry_pos)
WHERE has_body AND t.raw_time <> '' AND NOT is_standard
UNION ALL
SELECT line_id, entry_pos, attribute, 'negative_value', raw_value
FROM numeric_attributes
WHERE attribute <> 'cost_usd' AND is_number AND TRY_CAST(raw_value AS DOUBLE) < 0
UNION ALL
SELECT line_id, entry_pos, 'decision', 'unexpected_value', attributes ->> '/decision' AS given
FROM log_events
WHERE has_body AND json_exists(attributes, '$.decision')
  AND coalesce(given, '') NOT IN ('accept', 'reject')
UNION ALL
SELECT line_id, entry_pos, 'success', 'unexpected_value', attributes ->> '/success' AS given
FROM log_events
WHERE has_body AND json_exists(attributes, '$.success')
  AND coalesce(given, '') NOT IN ('true', 'false')
