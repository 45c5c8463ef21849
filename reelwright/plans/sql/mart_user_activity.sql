-- uses: clock
SELECT user_id, count(*) AS watches_last_30d, count(*) >= 12 AS was_active_last_month, max(client_time) AS last_watch_at
FROM user_events
WHERE event_type = 'view' AND client_time > (FROM clock) - INTERVAL 30 DAY
GROUP BY ALL
