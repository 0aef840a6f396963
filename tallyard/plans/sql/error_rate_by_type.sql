WITH kinds AS (
    SELECT model, status_code, count(*) AS error_count,
           count(*) FILTER (attempt > 1) AS retry_errors,
           (SELECT count(*) FROM api_requests r WHERE r.model = e.model) AS request_count
    FROM api_errors e
    GROUP BY model, status_code
)
SELECT *, error_count / nullif(request_count, 0) AS error_rate FROM kinds
