-- uses: users_by_tokens
SELECT * FROM users_by_tokens WHERE place <= 10
ORDER BY place
