-- uses: clock, mart_weekend_film_activity
SELECT user_id, film_id, count(DISTINCT request_id) AS views, count(DISTINCT bucket_date) AS weekend_days
FROM user_events JOIN mart_weekend_film_activity USING (film_id)
WHERE event_type = 'view' AND client_time > (FROM clock) - INTERVAL 14 DAY AND bucket_date > (FROM clock)::DATE - 14
GROUP BY ALL
HAVING count(*) >= 3
