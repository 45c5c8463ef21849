-- uses: dim_films
SELECT film_id, f.title, f.creation_date, f.rating, array_to_string(genres, ',') AS genre_names
FROM films f JOIN dim_films USING (film_id)
WHERE f.film_type = 'movie' AND list_contains(genres, 'Everyday Tale')
  AND (f.title ILIKE '%SKA%' OR description ILIKE '%SKA%' OR film_id ILIKE '%SKA%')
