WITH hours AS (
    SELECT *, date_trunc('hour', client_time) AS bucket_hour, bucket_hour + INTERVAL 2 HOUR AS deadline
    FROM user_events
    WHERE event_type = 'view'
)
SELECT bucket_hour, film_id,
       count(*) FILTER (server_time < deadline) AS views,
       count(DISTINCT user_id) FILTER (server_time < deadline) AS unique_viewers,
       count(*) FILTER (server_time >= deadline) AS late_views
FROM hours
WHERE deadline <= (SELECT max(server_time) FROM hours)
GROUP BY ALL
