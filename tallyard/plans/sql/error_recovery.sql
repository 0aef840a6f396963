WITH waits AS (
    SELECT status_code, (epoch_us(r."timestamp") - epoch_us(e."timestamp")) / 1e6 AS seconds
    FROM api_errors e ASOF LEFT JOIN (SELECT * FROM api_requests WHERE session_id <> '') r
      ON e.session_id = r.session_id AND e."timestamp" < r."timestamp"
)
SELECT status_code, count(*) AS error_count, count(seconds) AS recovered_count,
       avg(seconds) AS avg_wait_seconds, median(seconds) AS median_wait_seconds
FROM waits
GROUP BY ALL
