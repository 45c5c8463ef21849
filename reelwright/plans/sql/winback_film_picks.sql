-- uses: clock, audience_winback, dim_films
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, film_id)::INTEGER AS place,
       film_id, title, rating
FROM audience_winback JOIN dim_films ON list_has_any(top_genres, genres)
ANTI JOIN (SELECT user_id, film_id FROM user_events WHERE event_type = 'view') USING (user_id, film_id)
WHERE is_new AND creation_date <= (FROM clock)::DATE
QUALIFY place <= 5
