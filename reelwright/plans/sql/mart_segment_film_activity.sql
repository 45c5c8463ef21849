-- uses: clock, dim_users
SELECT client_time::DATE AS bucket_date, segment_code AS segment, film_id,
       count(*) AS views_24h, count(DISTINCT user_id) AS viewer_count_24h
FROM user_events JOIN dim_users USING (user_id)
WHERE event_type = 'view' AND client_time > (FROM clock) - INTERVAL 24 HOUR
GROUP BY ALL
