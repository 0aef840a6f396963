-- uses: validate_events
SELECT error_type, count(*) AS error_count
FROM (SELECT unnest(errors) AS error_type FROM validate_events)
GROUP BY ALL
ORDER BY error_count DESC, error_type
