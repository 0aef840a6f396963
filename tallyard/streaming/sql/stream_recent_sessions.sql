-- uses: upsert_sessions
WITH bound AS (SELECT max(started_at)::DATE - 6 AS first_date FROM sessions)
SELECT * EXCLUDE (merge_action)
FROM upsert_sessions
WHERE (SELECT first_date FROM bound) IS NULL OR started_at::DATE >= (SELECT first_date FROM bound)
