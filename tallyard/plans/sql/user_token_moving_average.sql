-- uses: user_daily_tokens
SELECT *, avg(total_tokens) OVER (PARTITION BY user_id ORDER BY date ROWS 6 PRECEDING)
          AS moving_avg_tokens
FROM user_daily_tokens
