-- uses: labelled_requests
WITH weeks AS (
    SELECT practice, date_trunc('week', date)::DATE AS week_start,
           sum(tokens)::BIGINT AS total_tokens
    FROM labelled_requests
    GROUP BY ALL
)
SELECT *, lag(total_tokens) OVER (PARTITION BY practice ORDER BY week_start) AS previous_tokens,
       (total_tokens - previous_tokens) / nullif(previous_tokens, 0) AS growth_rate
FROM weeks
