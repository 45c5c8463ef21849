-- uses: url_parameters, stop_words
-- Each term of each logged search phrase, with how often the phrase has it.
SELECT phrase, term AS query_term, count(*) AS repeats
FROM (
    SELECT phrase, lower(unnest(regexp_extract_all(phrase, '[\p{L}\p{Nd}]+'))) AS term
    FROM (SELECT DISTINCT value AS phrase FROM url_parameters WHERE path = '/api/films/search' AND name = 'query')
)
ANTI JOIN stop_words USING (term)
GROUP BY ALL
