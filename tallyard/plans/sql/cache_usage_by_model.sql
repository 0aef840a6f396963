WITH totals AS (
    SELECT model, count(*) AS request_count,
           count(*) FILTER (cache_read_tokens > 0) AS cached_requests,
           sum(input_tokens)::BIGINT AS input_tokens,
           sum(coalesce(cache_creation_tokens, 0))::BIGINT AS cache_creation_tokens,
           sum(coalesce(cache_read_tokens, 0))::BIGINT AS cache_read_tokens
    FROM api_requests
    GROUP BY model
)
SELECT *, cache_read_tokens / nullif(input_tokens + cache_creation_tokens + cache_read_tokens, 0)
          AS cache_hit_rate,
       cache_read_tokens / nullif(cache_creation_tokens, 0) AS reads_per_write
FROM totals
ORDER BY cache_read_tokens DESC, model
