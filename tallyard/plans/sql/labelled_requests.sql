-- Requests with their employee's labels, which are null for a stranger.
-- uses: dated_requests
SELECT r.*, e.email AS employee_email, e.full_name, e.practice, e.level, e.location
FROM dated_requests r LEFT JOIN employees e ON r.email = e.email
