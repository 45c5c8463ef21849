SELECT target_id AS genre_id, first(target_name ORDER BY created DESC, target_name) AS name
FROM film_links
WHERE link_role = 'genre'
GROUP BY ALL
