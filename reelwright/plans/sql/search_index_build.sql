-- uses: film_documents_build, stop_words
SELECT field_name, term, film_id, count(*) AS term_freq,
       (sum(count(*)) OVER (PARTITION BY field_name, film_id))::BIGINT AS field_length,
       count(*) OVER (PARTITION BY field_name, term) AS doc_freq
FROM (
    SELECT field_name, film_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS term
    FROM (
        SELECT film_id, unnest(['title', 'description', 'actors_names', 'writers_names',
               'directors_names']) AS field_name,
               unnest([title, description, array_to_string(actors_names, ' '), array_to_string(writers_names, ' '),
                       array_to_string(directors_names, ' ')]) AS text
        FROM film_documents_build
    )
)
ANTI JOIN stop_words USING (term)
GROUP BY field_name, term, film_id
