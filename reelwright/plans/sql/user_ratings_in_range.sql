-- uses: ratings_merge
SELECT user_id, count(*) AS film_count,
       list({'film_id': film_id, 'score': score} ORDER BY score DESC, film_id) AS ratings
FROM ratings_merge
WHERE score BETWEEN 8 AND 10
GROUP BY ALL
