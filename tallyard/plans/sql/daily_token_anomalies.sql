-- uses: daily_token_usage
SELECT date, total_tokens,
       abs(total_tokens - avg(total_tokens) OVER ())
       / nullif(stddev_samp(total_tokens) OVER (), 0) AS z_score,
       coalesce(z_score > 2.5, false) AS is_anomaly
FROM daily_token_usage
