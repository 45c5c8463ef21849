SELECT list_id, film_id, title, rating,
       row_number() OVER (PARTITION BY list_id ORDER BY rating DESC NULLS LAST, film_id) AS place_desc,
       row_number() OVER (PARTITION BY list_id ORDER BY rating NULLS LAST, film_id) AS place_asc,
       (place_desc - 1) // 50 + 1 AS page_no,
       count(*) OVER (PARTITION BY list_id) AS total_films, (total_films - 1) // 50 + 1 AS total_pages
FROM (SELECT target_id AS list_id, film_id FROM film_links WHERE link_role = 'genre' UNION SELECT 'all',
             film_id FROM films)
JOIN films USING (film_id)
