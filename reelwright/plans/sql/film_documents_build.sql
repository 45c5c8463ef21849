SELECT *, [p.name FOR p IN directors] AS directors_names, [p.name FOR p IN actors] AS actors_names,
       [p.name FOR p IN writers] AS writers_names
FROM (
    SELECT film_id, title, description, rating,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'genre'), []) AS genres,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'director'), []) AS directors,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'actor'), []) AS actors,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'writer'), []) AS writers
    FROM films
    LEFT JOIN (SELECT film_id, link_role, {'id': target_id, 'name': target_name} AS link FROM film_links)
        USING (film_id)
    GROUP BY ALL
)
