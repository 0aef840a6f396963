-- uses: dated_requests
SELECT coalesce(sum(tokens), 0)::BIGINT AS total_tokens,
       coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens,
       coalesce(avg(tokens), 0) AS avg_tokens_per_request,
       coalesce(sum(cost_usd), 0) AS total_cost,
       coalesce(avg(cost_usd), 0) AS avg_cost_per_request,
       if(sum(output_tokens) > 0, sum(input_tokens) / sum(output_tokens), 0) AS input_output_ratio
FROM dated_requests
