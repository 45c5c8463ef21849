SELECT film_id, title, rating, count(*) OVER () AS total_films, (total_films + 49) // 50 AS total_pages
FROM films
ORDER BY rating DESC NULLS LAST, film_id
LIMIT 50
