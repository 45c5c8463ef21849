-- uses: clock, mart_user_activity, mart_user_top_genres
SELECT user_id, top_genres, json_object('top_genres', top_genres)::VARCHAR AS context
FROM mart_user_activity JOIN mart_user_top_genres USING (user_id)
WHERE was_active_last_month AND last_watch_at < (FROM clock) - INTERVAL 7 DAY
