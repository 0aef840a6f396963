-- uses: dated_requests
WITH periods AS (SELECT unnest([7, 30]) AS days_back, max(date) AS end_date FROM dated_requests)
SELECT days_back, end_date - days_back AS start_date, end_date,
       count(*) AS total_requests, sum(tokens)::BIGINT AS total_tokens,
       sum(cost_usd) AS total_cost_usd, avg(duration_ms) AS avg_latency_ms,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions
FROM periods JOIN dated_requests ON date BETWEEN end_date - days_back AND end_date
GROUP BY ALL
