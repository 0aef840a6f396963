-- uses: user_daily_tokens
SELECT *, abs(total_tokens - avg(total_tokens) OVER series)
          / nullif(stddev_samp(total_tokens) OVER series, 0) AS z_score,
       coalesce(z_score > 2.5, false) AS is_anomaly
FROM user_daily_tokens
WINDOW series AS (PARTITION BY user_id)
