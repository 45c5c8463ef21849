-- uses: genre_sharing_films
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY rating DESC NULLS LAST, other_id)::INTEGER AS place,
       other_id AS similar_film_id, title, rating, count(*) OVER (PARTITION BY film_id) AS total_similar
FROM genre_sharing_films
QUALIFY place <= 50
