-- uses: labelled_requests
SELECT location, sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost,
       count(*) AS request_count, count(DISTINCT email) AS user_count
FROM labelled_requests
GROUP BY ALL
ORDER BY total_tokens DESC, location NULLS LAST
