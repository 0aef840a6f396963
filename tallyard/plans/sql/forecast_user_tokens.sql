-- uses: user_daily_tokens, date_range
WITH RECURSIVE smoothed(user_id, date, level, trend) AS (
    SELECT user_id, min(date), arg_min(total_tokens, date)::DOUBLE, 0::DOUBLE
    FROM user_daily_tokens
    GROUP BY user_id
    UNION ALL
    SELECT s.user_id, s.date + 1,
           0.5 * coalesce(total_tokens, 0)::DOUBLE + 0.5 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed s LEFT JOIN user_daily_tokens d ON d.user_id = s.user_id AND d.date = s.date + 1
    WHERE s.date < (SELECT max_date FROM date_range)
),
ahead AS (
    SELECT *, unnest(range(1, 8))::INT AS horizon
    FROM smoothed
    WHERE date = (SELECT max_date FROM date_range)
)
SELECT user_id, horizon, date + horizon AS forecast_date, level + horizon * trend AS forecast_tokens
FROM ahead
