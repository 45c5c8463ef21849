SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, message_id)::INTEGER AS place,
       message_id, channel, subject, body, body_format, status, sent_at, created_at
FROM outbox_messages
QUALIFY place <= 50
