-- uses: clock, dim_users, mart_segment_film_activity
SELECT user_id, film_id AS trending_film_id, segment, viewer_count_24h AS segment_viewers
FROM mart_segment_film_activity t JOIN dim_users u ON segment_code = segment
WHERE bucket_date = (FROM clock)::DATE AND viewer_count_24h > 100 AND film_id IS NOT NULL
  AND NOT EXISTS (
      FROM user_events e
      WHERE e.user_id = u.user_id AND e.film_id = t.film_id
        AND event_type = 'view' AND client_time > (FROM clock) - INTERVAL 30 DAY
  )
