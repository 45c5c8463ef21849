-- uses: ratings_merge
SELECT film_id, count(score) AS total_ratings, count(*) FILTER (score = 10) AS likes,
       count(*) FILTER (score = 0) AS dislikes,
       avg(score) AS average_score, floor(100 * sum(score) / count(score) + 0.5) / 100 AS average_rounded
FROM films FULL JOIN ratings_merge USING (film_id)
GROUP BY ALL
