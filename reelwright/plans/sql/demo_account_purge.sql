SELECT table_name, count(user_id) AS rows_before, count(*) FILTER (is_demo) AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM unnest(['accounts', 'user_events', 'dispatch_history', 'outbox_messages', 'community_calls']) AS t(table_name)
LEFT JOIN (
    SELECT 'accounts' AS table_name, user_id FROM accounts
    UNION ALL SELECT 'user_events', user_id FROM user_events
    UNION ALL SELECT 'dispatch_history', user_id FROM dispatch_history
    UNION ALL SELECT 'outbox_messages', user_id FROM outbox_messages
    UNION ALL SELECT 'community_calls', user_id FROM community_calls
) USING (table_name)
LEFT JOIN accounts USING (user_id)
GROUP BY table_name
