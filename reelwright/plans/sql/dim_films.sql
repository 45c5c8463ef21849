-- uses: clock
SELECT film_id, title, film_type, creation_date, rating,
       coalesce(creation_date > (FROM clock)::DATE - 30, false) AS is_new,
       (SELECT list(target_name ORDER BY target_name) FROM film_links l
        WHERE l.film_id = f.film_id AND link_role = 'genre') AS genres
FROM films f
