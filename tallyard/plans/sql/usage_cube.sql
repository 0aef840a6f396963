-- uses: labelled_requests
SELECT grouping(practice, level, location, model)::INT AS rolled_up,
       practice, level, location, model, count(*) AS request_count,
       sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost,
       count(DISTINCT user_id) AS unique_users
FROM labelled_requests
GROUP BY CUBE (practice, level, location, model)
HAVING count(*) > 0
