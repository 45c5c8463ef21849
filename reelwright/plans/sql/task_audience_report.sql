WITH tasks AS (
    SELECT *, try_cast(audience AS JSON) AS body, body ->> '$.type' AS kind FROM notify_tasks
), asked AS (
    SELECT DISTINCT task_id, lower(unnest(body ->> '$.values[*]')) AS user_id FROM tasks WHERE kind = 'user_ids'
    UNION ALL
    SELECT task_id, user_id FROM tasks JOIN accounts ON kind = 'all_users'
)
SELECT task_id, msg_template.code AS template_code, coalesce(kind IN ('user_ids', 'all_users'), false) AS supported,
       CASE WHEN supported THEN count(user_id) END AS requested_users,
       CASE WHEN supported THEN count(user_id) - count(login) END AS missing_users,
       CASE WHEN supported
           THEN count(login) FILTER (channel = 'email' AND coalesce(email, '') = '') END AS without_address,
       requested_users - missing_users - without_address AS reachable_users
FROM tasks LEFT JOIN asked USING (task_id) LEFT JOIN accounts USING (user_id)
GROUP BY task_id, template_code, kind
