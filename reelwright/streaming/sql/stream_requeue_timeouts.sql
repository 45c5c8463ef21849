-- uses: clock
WITH logged AS (
    SELECT *, lead(created_at) OVER (PARTITION BY message_id ORDER BY created_at, log_id) AS next_at
    FROM worker_log
    WHERE message_id IS NOT NULL AND operation IN ('claim', 'sent', 'failed:dead', 'failed:pending', 'recovery_requeue')
)
SELECT log_id, l.message_id, coalesce(status, 'queued') AS stuck_from,
       l.created_at + to_seconds(CASE stuck_from WHEN 'sending' THEN 600 ELSE 300 END) AS due_at,
       status IS NOT NULL AS requeued
FROM logged l
LEFT JOIN (FROM outbox_messages WHERE status IN ('queued', 'sending')) m
       ON m.message_id = l.message_id AND queued_at = l.created_at
WHERE operation = 'claim' AND due_at < least(next_at, (FROM clock))
