-- uses: clock
SELECT message_id, CASE WHEN attempts >= 5 THEN 'dead' ELSE 'pending' END AS status, attempts,
       CASE WHEN attempts < 5 THEN (FROM clock) + to_seconds(30 * 2 ** greatest(attempts, 0)) END AS next_attempt_at,
       'relay outage' AS last_error
FROM outbox_messages m
WHERE m.status = 'sending'
