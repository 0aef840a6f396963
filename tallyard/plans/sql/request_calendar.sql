-- Every date from the first to the last request.
-- uses: date_range
SELECT unnest(generate_series(min_date, max_date, INTERVAL 1 DAY))::DATE AS date FROM date_range
