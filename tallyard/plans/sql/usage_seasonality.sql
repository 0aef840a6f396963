-- uses: labelled_requests, request_calendar
WITH grid AS (
    SELECT practice, unnest((SELECT list(date) FROM request_calendar)) AS date
    FROM (SELECT DISTINCT practice FROM labelled_requests)
),
days AS (
    SELECT g.practice, g.date, coalesce(sum(tokens), 0) AS tokens
    FROM grid g LEFT JOIN labelled_requests r
      ON r.practice IS NOT DISTINCT FROM g.practice AND r.date = g.date
    GROUP BY ALL
),
trends AS (
    SELECT *, avg(tokens) OVER week AS trend, count(*) OVER week AS days_around
    FROM days
    WINDOW week AS (PARTITION BY practice ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT practice, dayofweek(date)::INT AS day_of_week, count(*) AS day_count,
       avg(tokens / trend) AS seasonal_index
FROM trends
WHERE days_around = 7 AND trend > 0
GROUP BY ALL
