-- uses: dated_requests
SELECT date, sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
       sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost, count(*) AS request_count,
       count(DISTINCT user_id) AS active_users, avg(duration_ms) AS avg_latency_ms
FROM dated_requests
GROUP BY ALL
ORDER BY date
