-- uses: users_by_tokens
SELECT (row_number() OVER (ORDER BY total_cost DESC, email NULLS LAST))::INT AS place,
       email, full_name, practice, level, total_cost, total_tokens, request_count
FROM users_by_tokens
ORDER BY 1 LIMIT 10
