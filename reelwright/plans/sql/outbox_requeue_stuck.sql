-- uses: clock
SELECT message_id, m.status AS stuck_from, 'pending' AS status, attempts, NULL::TIMESTAMPTZ AS next_attempt_at,
       coalesce(m.last_error, '') || ' [recovery: stuck from ' || m.status || ']' AS last_error
FROM outbox_messages m
WHERE queued_at < (FROM clock) - to_seconds(CASE m.status WHEN 'queued' THEN 300 WHEN 'sending' THEN 600 END)
