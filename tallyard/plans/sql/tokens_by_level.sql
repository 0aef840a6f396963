-- uses: labelled_requests
SELECT level, TRY_CAST(regexp_extract(level, '^L([1-9]|10)$', 1) AS INT) AS sort_key,
       sum(tokens)::BIGINT AS total_tokens, sum(cost_usd) AS total_cost,
       count(*) AS request_count, count(DISTINCT email) AS user_count
FROM labelled_requests
GROUP BY ALL
ORDER BY sort_key NULLS LAST, level NULLS LAST
