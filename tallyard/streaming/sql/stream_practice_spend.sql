-- uses: labelled_requests
SELECT practice, date_trunc('month', date)::DATE AS month_start, count(*) AS request_count,
       sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost
FROM labelled_requests
GROUP BY ALL
