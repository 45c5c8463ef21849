SELECT 'user_events' AS table_name, count(*) AS row_count FROM user_events
UNION ALL SELECT 'topic_records', count(*) FROM topic_records
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'films', count(*) FROM films
UNION ALL SELECT 'film_links', count(*) FROM film_links
UNION ALL SELECT 'alert_rules', count(*) FROM alert_rules
UNION ALL SELECT 'dispatch_history', count(*) FROM dispatch_history
UNION ALL SELECT 'notify_tasks', count(*) FROM notify_tasks
UNION ALL SELECT 'outbox_messages', count(*) FROM outbox_messages
UNION ALL SELECT 'worker_log', count(*) FROM worker_log
UNION ALL SELECT 'community_calls', count(*) FROM community_calls
UNION ALL SELECT 'container_logs', count(*) FROM container_logs
