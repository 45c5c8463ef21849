SELECT message_id,
       CASE last(operation ORDER BY created_at, log_id)
           WHEN 'claim' THEN 'queued' WHEN 'sent' THEN 'sent' WHEN 'failed:dead' THEN 'dead'
               ELSE 'pending' END AS state,
       max(created_at) AS state_since,
       count(*) FILTER (operation = 'claim') AS claims,
       count(*) FILTER (operation LIKE 'failed:%') AS failures,
       count(*) FILTER (operation = 'recovery_requeue') AS requeues,
       last(note ORDER BY created_at, log_id) FILTER (operation LIKE 'failed:%') AS last_note
FROM worker_log
WHERE message_id IS NOT NULL AND operation IN ('claim', 'sent', 'failed:dead', 'failed:pending', 'recovery_requeue')
GROUP BY message_id
