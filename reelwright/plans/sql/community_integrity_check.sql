WITH calls AS (
    SELECT DISTINCT * FROM community_calls
), repeated AS (
    SELECT kind FROM calls WHERE film_id IS NOT NULL GROUP BY kind, user_id, film_id HAVING count(*) > 1
)
SELECT 'repeated_rating' AS check_name, count(*) AS violations FROM repeated WHERE kind = 'rate'
UNION ALL SELECT 'repeated_bookmark', count(*) FROM repeated WHERE kind = 'bookmark'
UNION ALL SELECT 'repeated_review', count(*) FROM repeated WHERE kind = 'review'
UNION ALL SELECT 'rating_range', count(*) FROM calls WHERE kind = 'rate' AND coalesce(score, -1) NOT BETWEEN 0 AND 10
UNION ALL SELECT 'vote_value', count(*) FROM calls WHERE kind = 'vote' AND coalesce(score, 0) NOT IN (1, -1)
UNION ALL SELECT 'orphan_vote', count(*)
FROM calls ANTI JOIN (SELECT review_id FROM calls WHERE kind = 'review') USING (review_id)
WHERE kind = 'vote'
