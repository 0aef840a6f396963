-- uses: users_by_tokens
SELECT place, full_name AS name, practice, level, location,
       format('{:,}', total_tokens) AS tokens, format('${:,.2f}', total_cost) AS cost,
       request_count AS requests, session_count AS sessions
FROM users_by_tokens
WHERE place <= 15
ORDER BY place
