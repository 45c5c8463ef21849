-- uses: access_log_parse, film_documents_build
SELECT film_id, requests, d.film_id IS NOT NULL AS found, d.* EXCLUDE (film_id)
FROM (
    SELECT lower(uri[12:47]) AS film_id, count(*) AS requests
    FROM access_log_parse
    WHERE regexp_full_match(split_part(uri, '?', 1), '/api/films/[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    GROUP BY ALL
)
LEFT JOIN film_documents_build d USING (film_id)
