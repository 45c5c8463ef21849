-- uses: search_index_build
-- The BM25 score of each term in each field of each film, titles tripled.
SELECT field_name, term AS index_term, film_id,
       CASE field_name WHEN 'title' THEN 3 ELSE 1 END * ln(1 + (film_count - doc_freq + 0.5) / (doc_freq + 0.5))
       * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * field_length / mean_length)) AS score
FROM search_index_build
JOIN (
    SELECT field_name, count(DISTINCT film_id) AS film_count, sum(term_freq) / film_count AS mean_length
    FROM search_index_build
    GROUP BY field_name
) USING (field_name)
