-- uses: film_documents_build
SELECT film_id, row_number() OVER (ORDER BY f.creation_date DESC NULLS FIRST, f.title, film_id) AS place,
       (place - 1) // 50 + 1 AS page_no, (count(*) OVER () - 1) // 50 + 1 AS total_pages,
       nullif(page_no, 1) - 1 AS prev_page, nullif(page_no, total_pages) + 1 AS next_page,
       f.title, coalesce(f.description, '') AS description, f.creation_date::VARCHAR AS creation_date, f.rating,
       film_type,
       list_sort(list_distinct([g.name FOR g IN d.genres])) AS genres, list_sort(list_distinct(actors_names)) AS actors,
       list_sort(list_distinct(directors_names)) AS directors, list_sort(list_distinct(writers_names)) AS writers
FROM films f JOIN film_documents_build d USING (film_id)
