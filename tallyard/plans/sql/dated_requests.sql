-- Requests with their UTC date and their tokens.
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(input_tokens AS BIGINT) + output_tokens AS tokens
FROM api_requests
