SELECT message_id,
       CASE WHEN m.status IS NULL THEN 'not_found'
            WHEN m.status = 'sent' THEN 'skip_sent'
            WHEN m.status = 'dead' THEN 'skip_dead'
            WHEN channel = 'email' AND coalesce(recipient_address, '') = '' THEN 'no_address'
            ELSE 'send' END AS decision,
       CASE decision WHEN 'send' THEN 'sending' WHEN 'no_address' THEN 'dead' ELSE m.status END AS status,
       CASE WHEN decision IN ('send', 'no_address') THEN m.attempts + 1 ELSE m.attempts END AS attempts
FROM (SELECT DISTINCT message_id FROM worker_log WHERE operation = 'claim' AND message_id IS NOT NULL)
LEFT JOIN outbox_messages m USING (message_id)
