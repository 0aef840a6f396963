-- uses: load_employees
SELECT n.*, CASE WHEN o.email IS NULL THEN 'inserted'
                 WHEN (n.full_name, n.practice, n.level, n.location)
                    = (o.full_name, o.practice, o.level, o.location) THEN 'unchanged'
                 ELSE 'updated' END AS merge_action
FROM load_employees n LEFT JOIN employees o ON n.email = o.email
UNION ALL
SELECT * EXCLUDE (created_at), 'absent' FROM employees ANTI JOIN load_employees USING (email)
