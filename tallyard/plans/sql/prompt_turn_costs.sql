-- uses: dated_requests
WITH turns AS (
    SELECT session_id, "timestamp" AS turn_start,
           row_number() OVER (PARTITION BY session_id ORDER BY "timestamp") AS turn_number,
           max(prompt_length) AS prompt_length
    FROM user_prompts
    WHERE session_id <> ''
    GROUP BY session_id, "timestamp"
),
asked AS (
    SELECT t.session_id, turn_start, count(*) AS requests, sum(tokens) AS tokens,
           sum(cost_usd) AS cost
    FROM dated_requests r ASOF JOIN turns t
      ON r.session_id = t.session_id AND r."timestamp" >= t.turn_start
    GROUP BY ALL
),
ran AS (
    SELECT t.session_id, turn_start, count(*) AS runs
    FROM tool_results r ASOF JOIN turns t
      ON r.session_id = t.session_id AND r."timestamp" >= t.turn_start
    GROUP BY ALL
)
SELECT turns.*, coalesce(requests, 0) AS request_count, coalesce(tokens, 0)::BIGINT AS total_tokens,
       coalesce(cost, 0) AS total_cost, coalesce(runs, 0) AS tool_executions
FROM turns
LEFT JOIN asked USING (session_id, turn_start)
LEFT JOIN ran USING (session_id, turn_start)
