-- uses: dated_requests
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM dated_requests
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM visits GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
