-- Each report computed from nothing, over the tables as they are after each phase.
-- uses: loadable_events, load_employees
WITH phases(phase, origin) AS (
    VALUES ('stored', 'stored'), ('compacted', 'stored'), ('compacted', 'delivered'),
           ('refreshed', 'delivered')
), events AS (
    SELECT 'stored' AS origin, 'api_requests' AS target_table, * FROM api_requests
    UNION ALL BY NAME SELECT 'stored' AS origin, 'api_errors' AS target_table, * FROM api_errors
    UNION ALL BY NAME SELECT 'delivered' AS origin, * FROM loadable_events
), calls AS (
    SELECT *, timezone('UTC', "timestamp") AS clock, target_table = 'api_requests' AS is_request,
           input_tokens::BIGINT + output_tokens AS tokens
    FROM events JOIN phases USING (origin)
    WHERE target_table IN ('api_requests', 'api_errors')
), directories AS (
    SELECT unnest(['stored', 'compacted']) AS phase, email, practice FROM employees
    UNION ALL SELECT 'refreshed', email, practice FROM load_employees
)
SELECT phase, 'stream_daily_usage' AS report,
       timezone('UTC', date_trunc('day', clock)::TIMESTAMP) AS period_start,
       NULL::VARCHAR AS practice, count(*) AS request_count, sum(tokens)::BIGINT AS total_tokens,
       sum(cost_usd) AS total_cost, count(DISTINCT user_id) AS active_users,
       NULL::BIGINT AS error_count
FROM calls WHERE is_request
GROUP BY 1, 3
UNION ALL
SELECT phase, 'stream_hourly_error_rate', timezone('UTC', date_trunc('hour', clock)), NULL,
       count(*) FILTER (is_request), NULL, NULL, NULL, count(*) FILTER (NOT is_request)
FROM calls
GROUP BY 1, 3
UNION ALL
SELECT phase, 'stream_practice_spend', timezone('UTC', date_trunc('month', clock)::TIMESTAMP),
       practice, count(*), sum(tokens)::BIGINT, sum(cost_usd), NULL, NULL
FROM calls LEFT JOIN directories USING (phase, email) WHERE is_request
GROUP BY 1, 3, 4
