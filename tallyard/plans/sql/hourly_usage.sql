-- uses: dated_requests
SELECT hour(timezone('UTC', "timestamp"))::INT AS hour, count(*) AS request_count,
       sum(tokens)::BIGINT AS total_tokens, avg(duration_ms) AS avg_latency_ms
FROM dated_requests
GROUP BY ALL
ORDER BY hour
