-- uses: dated_requests
WITH days AS (
    SELECT date, count(*) AS request_count,
           (SELECT count(*) FROM api_errors e
            WHERE timezone('UTC', e."timestamp")::DATE = date) AS error_count
    FROM dated_requests
    GROUP BY date
)
SELECT *, error_count / request_count AS error_rate FROM days
ORDER BY date
