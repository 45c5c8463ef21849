-- uses: clock
SELECT message_id,
       (row_number() OVER (ORDER BY coalesce(m.next_attempt_at, created_at), message_id) - 1) // 200 + 1 AS batch_no,
       channel, 'queued' AS status, (FROM clock) AS queued_at, NULL::TIMESTAMPTZ AS next_attempt_at
FROM outbox_messages m
WHERE m.status = 'pending' AND (m.next_attempt_at IS NULL OR m.next_attempt_at <= (FROM clock))
