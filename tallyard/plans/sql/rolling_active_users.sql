-- uses: request_calendar, dated_requests
SELECT c.date,
       count(DISTINCT user_id) FILTER (v.date = c.date) AS active_1d,
       count(DISTINCT user_id) FILTER (v.date > c.date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d
FROM request_calendar c
LEFT JOIN (SELECT DISTINCT user_id, date FROM dated_requests) v
       ON v.date BETWEEN c.date - 29 AND c.date
GROUP BY c.date
ORDER BY c.date
