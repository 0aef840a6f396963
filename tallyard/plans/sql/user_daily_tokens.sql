-- Each user's tokens on each date with requests.
-- uses: dated_requests
SELECT user_id, date, sum(tokens)::BIGINT AS total_tokens FROM dated_requests GROUP BY ALL
