-- uses: clock
SELECT CASE WHEN isodow(client_time) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type, count(*) AS views
FROM user_events
WHERE event_type = 'view' AND client_time > (FROM clock) - INTERVAL 60 DAY
GROUP BY ALL
