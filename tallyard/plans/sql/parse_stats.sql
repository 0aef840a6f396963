-- uses: log_batches, log_entries, parse_errors
SELECT (SELECT count(batch) FROM log_batches) AS batches_parsed,
       (SELECT count(event) FROM log_entries) AS events_parsed,
       (SELECT count(*) FROM parse_errors) AS parse_errors
