-- uses: loadable_events, load_employees
SELECT practice, sum(input_tokens::BIGINT + output_tokens)::BIGINT AS total_tokens,
       sum(cost_usd) AS total_cost, count(*) AS request_count,
       total_tokens / request_count AS avg_tokens_per_request
FROM loadable_events LEFT JOIN load_employees USING (email)
WHERE target_table = 'api_requests'
GROUP BY practice
ORDER BY total_tokens DESC, practice NULLS LAST
