-- uses: stored_events
WITH entries AS (
    SELECT *, floor(epoch_us("timestamp") / 1000)::BIGINT AS entry_ms FROM stored_events
)
SELECT 'assistant.' || table_name[:-2] AS body, timezone('UTC', "timestamp")::DATE AS event_date,
       count(*) AS entry_count, count(DISTINCT session_id) AS session_count,
       count(email) AS email_count, min(entry_ms) AS first_ms, max(entry_ms) AS last_ms
FROM entries
GROUP BY ALL
