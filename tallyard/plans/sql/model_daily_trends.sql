-- uses: dated_requests
SELECT model, date, count(*) AS request_count, sum(cost_usd) AS total_cost,
       avg(sum(cost_usd)) OVER (series ROWS 6 PRECEDING) AS moving_avg_cost,
       sum(sum(cost_usd)) OVER series AS cumulative_cost,
       avg(duration_ms) AS avg_latency_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_latency_ms
FROM dated_requests
GROUP BY model, date
WINDOW series AS (PARTITION BY model ORDER BY date)
