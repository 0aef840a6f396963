-- uses: dated_requests
SELECT model, count(*) AS request_count,
       avg(tokens) AS avg_tokens_per_request, avg(cost_usd) AS avg_cost_per_request,
       1000 * sum(cost_usd) / nullif(sum(tokens), 0) AS cost_per_1k_tokens,
       avg(output_tokens / nullif(input_tokens, 0)) AS output_input_ratio,
       avg(duration_ms / nullif(output_tokens, 0)) AS ms_per_output_token
FROM dated_requests
GROUP BY ALL
ORDER BY request_count DESC, model
