-- uses: loadable_events
WITH requests AS (
    SELECT *, false AS is_new FROM api_requests
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM loadable_events WHERE target_table = 'api_requests'
)
SELECT timezone('UTC', "timestamp")::DATE AS date, sum(input_tokens)::BIGINT AS input_tokens,
       sum(output_tokens)::BIGINT AS output_tokens,
       (sum(input_tokens) + sum(output_tokens))::BIGINT AS total_tokens,
       sum(cost_usd) AS total_cost, count(*) AS request_count,
       count(DISTINCT user_id) AS active_users, avg(duration_ms) AS avg_latency_ms,
       bool_or(is_new) AS refreshed
FROM requests
GROUP BY 1
