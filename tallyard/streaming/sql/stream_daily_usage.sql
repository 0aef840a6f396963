-- uses: daily_token_usage
SELECT * FROM daily_token_usage
ORDER BY date
