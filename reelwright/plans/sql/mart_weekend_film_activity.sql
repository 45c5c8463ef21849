-- uses: clock
SELECT client_time::DATE AS bucket_date, film_id, count(*) AS views, count(DISTINCT user_id) AS unique_viewers
FROM user_events
WHERE event_type = 'view' AND client_time > (FROM clock) - INTERVAL 60 DAY AND isodow(client_time) > 5
GROUP BY ALL
