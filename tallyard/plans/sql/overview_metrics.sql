-- uses: dated_requests
SELECT count(*) AS total_requests,
       coalesce(sum(tokens), 0)::BIGINT AS total_tokens,
       coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens,
       coalesce(sum(cost_usd), 0) AS total_cost_usd,
       coalesce(avg(duration_ms), 0) AS avg_latency_ms,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions
FROM dated_requests
