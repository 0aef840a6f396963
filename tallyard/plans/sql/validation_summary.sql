-- uses: validate_events, event_warnings
SELECT count(*) AS total_records, count(*) FILTER (is_valid) AS valid_records,
       count(*) FILTER (NOT is_valid) AS invalid_records,
       (SELECT count(*) FROM event_warnings) AS warnings_count,
       coalesce(avg(is_valid::INT), 0) AS validity_rate
FROM validate_events
