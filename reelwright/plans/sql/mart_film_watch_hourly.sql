SELECT date_trunc('hour', client_time) AS bucket_hour, film_id, count(*) AS views,
       count(DISTINCT user_id) AS unique_viewers
FROM user_events
WHERE event_type = 'view'
GROUP BY ALL
