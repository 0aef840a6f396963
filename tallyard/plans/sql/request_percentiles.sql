-- uses: dated_requests
WITH measured AS (
    SELECT model, unnest(['duration_ms', 'total_tokens', 'cost_usd']) AS measure,
           unnest([duration_ms::DOUBLE, tokens::DOUBLE, cost_usd]) AS value
    FROM dated_requests
)
SELECT model, measure, count(*) AS request_count,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99
FROM measured
GROUP BY GROUPING SETS ((model, measure), (measure))
