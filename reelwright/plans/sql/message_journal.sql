SELECT message_id, task_id, task_name, user_id, m.channel, recipient_address, status, attempts, subject,
       m.created_at, sent_at, next_attempt_at, last_error
FROM outbox_messages m LEFT JOIN notify_tasks USING (task_id)
