-- uses: dated_requests
SELECT dayofweek(date)::INT AS day_of_week, hour(timezone('UTC', "timestamp"))::INT AS hour,
       count(*) AS request_count, sum(tokens)::BIGINT AS total_tokens
FROM dated_requests
GROUP BY ALL
ORDER BY day_of_week, hour
