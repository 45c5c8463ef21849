-- uses: dim_films
SELECT user_id, film_id, max(progress_seconds) AS max_progress,
       avg((max_progress < 900)::INTEGER) OVER (PARTITION BY film_id) AS dropoff_share
FROM user_events JOIN dim_films USING (film_id)
WHERE event_type = 'view' AND is_new AND progress_seconds IS NOT NULL
GROUP BY user_id, film_id
QUALIFY dropoff_share > 0.7 AND max_progress < 900
