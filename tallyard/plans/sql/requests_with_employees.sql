-- uses: labelled_requests
SELECT session_id, user_id, email, "timestamp", model, tokens AS total_tokens, cost_usd,
       employee_email, full_name, practice, level, location
FROM labelled_requests
