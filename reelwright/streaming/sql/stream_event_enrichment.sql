-- uses: dim_films, dim_users
SELECT request_id, event_type, user_id, film_id, client_time, title, is_new, genres, segment_code
FROM user_events LEFT JOIN dim_films USING (film_id) LEFT JOIN dim_users USING (user_id)
