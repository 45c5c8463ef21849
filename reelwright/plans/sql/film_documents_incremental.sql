-- uses: clock
WITH loads AS (
    SELECT *, as_of - INTERVAL 7 DAY AS mark, greatest(modified, last_link) AS changed_at,
           CASE WHEN changed_at > mark AND changed_at <= as_of THEN 2 WHEN created <= mark THEN 1 END AS loaded_by
    FROM (SELECT *, (FROM clock) AS as_of FROM films)
    LEFT JOIN (SELECT film_id, max(created) AS last_link FROM film_links GROUP BY ALL) USING (film_id)
), links AS (
    SELECT film_id, link_role, {'id': target_id, 'name': target_name} AS link
    FROM film_links l JOIN loads USING (film_id)
    WHERE loaded_by = 2 OR l.created <= mark
)
SELECT * EXCLUDE (loaded_by), [p.name FOR p IN directors] AS directors_names, [p.name FOR p IN actors] AS actors_names,
       [p.name FOR p IN writers] AS writers_names, loaded_by
FROM (
    SELECT film_id, title, description, rating, loaded_by,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'genre'), []) AS genres,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'director'), []) AS directors,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'actor'), []) AS actors,
           coalesce(list(link ORDER BY link.name, link.id) FILTER (link_role = 'writer'), []) AS writers
    FROM loads LEFT JOIN links USING (film_id)
    WHERE loaded_by IS NOT NULL
    GROUP BY ALL
)
