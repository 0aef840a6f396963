-- uses: labelled_requests
SELECT practice, sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost,
       count(*) AS request_count, avg(tokens) AS avg_tokens_per_request,
       sum(tokens) / nullif(sum(sum(tokens)) OVER (), 0) AS token_share
FROM labelled_requests
GROUP BY practice
ORDER BY total_tokens DESC, practice NULLS LAST
