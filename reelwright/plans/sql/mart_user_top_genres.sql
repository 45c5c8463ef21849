-- uses: clock
SELECT user_id, list(target_name ORDER BY views DESC, target_name)[1:3] AS top_genres
FROM (
    SELECT user_id, target_name, count(*) AS views
    FROM user_events JOIN films USING (film_id) JOIN film_links USING (film_id)
    WHERE event_type = 'view' AND client_time > (FROM clock) - INTERVAL 30 DAY AND link_role = 'genre'
    GROUP BY ALL
)
GROUP BY user_id
