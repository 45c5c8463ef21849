-- uses: audience_dropoff, genre_sharing_films
SELECT user_id, film_id, other_id AS alternative_film_id, rating AS alternative_rating
FROM audience_dropoff
LEFT JOIN (
    SELECT user_id, film_id, other_id, rating
    FROM audience_dropoff JOIN genre_sharing_films USING (film_id)
    ANTI JOIN (SELECT user_id, film_id AS other_id FROM user_events WHERE event_type = 'view') USING (user_id, other_id)
    WHERE other_id NOT IN (SELECT film_id FROM audience_dropoff)
    QUALIFY row_number() OVER (PARTITION BY user_id, film_id ORDER BY rating DESC NULLS LAST, other_id) = 1
) USING (user_id, film_id)
