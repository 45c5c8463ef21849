-- uses: clock, ratings_merge
WITH earlier AS (
    SELECT film_id, CASE WHEN kind = 'rate' THEN score END AS old_score
    FROM community_calls
    WHERE film_id IS NOT NULL AND called_at <= (FROM clock) - INTERVAL 1 DAY
      AND (kind = 'unrate' OR kind = 'rate' AND score BETWEEN 0 AND 10)
    QUALIFY row_number() OVER (PARTITION BY user_id, film_id ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT film_id, count(old_score) AS ratings_before, count(*) FILTER (old_score = 10) AS likes_before,
       count(score) - ratings_before AS ratings_delta, count(*) FILTER (score = 10) - likes_before AS likes_delta
FROM (FROM earlier UNION ALL BY NAME SELECT film_id, score FROM ratings_merge)
GROUP BY film_id
HAVING ratings_delta <> 0 OR likes_delta <> 0
