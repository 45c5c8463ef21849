-- uses: phrase_terms, term_scores
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY round(max(total), 6) DESC, film_id)::INTEGER AS place,
       film_id, max(total) AS score, count(*) OVER (PARTITION BY phrase) AS total_hits
FROM (
    SELECT phrase, film_id, field_name, sum(repeats * score) AS total
    FROM phrase_terms JOIN term_scores ON index_term = query_term
    GROUP BY ALL
)
GROUP BY phrase, film_id
QUALIFY place <= 50
