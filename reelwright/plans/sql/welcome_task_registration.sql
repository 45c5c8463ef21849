-- uses: clock
WITH welcome AS (
    FROM (SELECT msg_template.* FROM notify_tasks)
    WHERE code = 'first_steps'
    ORDER BY updated_at DESC, subject DESC, body DESC, body_format DESC, is_active DESC
    LIMIT 1
)
SELECT 'welcome:' || user_id AS idempotency_key,
       concat_ws(':', 'event', (SELECT code FROM welcome), user_id) AS task_name,
       json_object('type', 'user_ids', 'values', [user_id])::VARCHAR AS audience, (FROM clock) AS next_run_at,
       CASE WHEN (SELECT is_active FROM welcome) IS NOT TRUE THEN 'refused'
            WHEN 'welcome:' || user_id IN (SELECT idempotency_key FROM notify_tasks) THEN 'repeated'
            ELSE 'applied' END AS outcome
FROM accounts
