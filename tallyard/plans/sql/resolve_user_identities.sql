WITH RECURSIVE pairs AS (
    SELECT DISTINCT user_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM (SELECT user_id, email FROM sessions UNION SELECT user_id, email FROM api_requests)
),
reachable(user_id, other) AS (
    SELECT user_id, user_id FROM pairs
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r JOIN pairs a ON a.user_id = r.other JOIN pairs b ON b.email = a.email
),
members AS (SELECT user_id, min(other) AS group_id FROM reachable GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS id_count, count(DISTINCT email) AS email_count
    FROM members JOIN pairs USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, id_count, email_count FROM members JOIN sizes USING (group_id)
