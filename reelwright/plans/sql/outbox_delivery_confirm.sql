-- uses: clock
SELECT message_id, 'sent' AS status, attempts, (FROM clock) AS sent_at,
       NULL::TIMESTAMPTZ AS next_attempt_at, NULL::VARCHAR AS last_error
FROM outbox_messages m
WHERE m.status = 'sending'
