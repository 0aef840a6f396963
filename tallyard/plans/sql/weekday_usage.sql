-- uses: dated_requests
SELECT dayofweek(date)::INT AS day_of_week, dayname(date) AS day_name,
       (isodow(date) - 1)::INT AS sort_key, count(*) AS request_count,
       sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost
FROM dated_requests
GROUP BY ALL
ORDER BY sort_key
