-- Every ordered pair of different films that share a genre.
SELECT DISTINCT own.film_id, other.film_id AS other_id, f.title, f.rating
FROM film_links own JOIN film_links other USING (link_role, target_id) JOIN films f ON f.film_id = other.film_id
WHERE link_role = 'genre' AND own.film_id <> other.film_id AND own.film_id IN (SELECT film_id FROM films)
