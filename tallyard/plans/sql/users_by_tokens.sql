-- Every employee with requests, and the strangers as one row, placed by tokens.
-- uses: labelled_requests
SELECT (row_number() OVER (ORDER BY sum(tokens) DESC, employee_email NULLS LAST))::INT AS place,
       employee_email AS email, full_name, practice, level, location,
       sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost,
       count(*) AS request_count, count(DISTINCT session_id) AS session_count
FROM labelled_requests
GROUP BY employee_email, full_name, practice, level, location
