-- A report has one row per distinct key, and its control total counts the rows behind them.
-- uses: labelled_requests, date_range
WITH periods AS (
    SELECT unnest(['all', 'last_7', 'last_30']) AS period,
           unnest([min_date, max_date - 7, max_date - 30]) AS start_date, max_date AS end_date
    FROM date_range
    WHERE max_date IS NOT NULL
),
keyed AS (
    SELECT "timestamp", 1 AS weight, unnest(map_keys(keys)) AS report,
           unnest(map_values(keys)) AS key
    FROM (
        SELECT "timestamp", MAP {
            'overview_metrics': '', 'daily_token_usage': date::VARCHAR,
            'error_rate_by_day': date::VARCHAR, 'tokens_by_practice': practice,
            'tokens_by_level': level, 'tokens_by_location': location, 'tokens_by_model': model,
            'token_efficiency': model, 'weekday_usage': dayname(date),
            'hourly_usage': strftime(timezone('UTC', "timestamp"), '%H'),
            'usage_heatmap': strftime(timezone('UTC', "timestamp"), '%a %H')
        } AS keys
        FROM labelled_requests
    )
    UNION ALL SELECT "timestamp", 0, 'tool_usage_summary', tool_name FROM tool_decisions
    UNION ALL SELECT "timestamp", 1, 'tool_usage_summary', tool_name FROM tool_results
    UNION ALL SELECT "timestamp", 1, 'tool_usage_by_practice',
                     to_json([practice, tool_name])::VARCHAR
              FROM tool_results LEFT JOIN employees USING (email)
    UNION ALL SELECT "timestamp", 1, 'error_summary', to_json([status_code, error_message])::VARCHAR
              FROM api_errors
),
report_rows AS (
    SELECT period, report, sum(weight) AS control
    FROM periods JOIN keyed ON timezone('UTC', "timestamp")::DATE BETWEEN start_date AND end_date
    GROUP BY period, report, key
    UNION ALL
    SELECT period, 'top_users_by_tokens', count(*)
    FROM periods JOIN labelled_requests ON date BETWEEN start_date AND end_date
    GROUP BY period, employee_email
    QUALIFY row_number() OVER (
        PARTITION BY period ORDER BY sum(tokens) DESC, employee_email NULLS LAST
    ) <= 15
),
published AS (
    SELECT *, unnest([
        'overview_metrics', 'daily_token_usage', 'tokens_by_practice', 'tokens_by_model',
        'hourly_usage', 'weekday_usage', 'usage_heatmap', 'tokens_by_level', 'tokens_by_location',
        'top_users_by_tokens', 'tool_usage_summary', 'tool_usage_by_practice', 'token_efficiency',
        'error_summary', 'error_rate_by_day'
    ]) AS report
    FROM periods
)
SELECT period, report, start_date, end_date, count(control) AS row_count,
       coalesce(sum(control), 0)::BIGINT AS control_total
FROM published LEFT JOIN report_rows USING (period, report)
GROUP BY ALL
