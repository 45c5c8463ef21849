SELECT user_id, film_id, last(score ORDER BY called_at, call_id) AS score,
       min(called_at) AS created_at, max(called_at) AS updated_at
FROM community_calls c
WHERE kind = 'rate' AND film_id IS NOT NULL AND score BETWEEN 0 AND 10
  AND NOT EXISTS (
      FROM community_calls later
      WHERE later.kind = 'unrate' AND later.user_id = c.user_id AND later.film_id = c.film_id
        AND (later.called_at, later.call_id) > (c.called_at, c.call_id)
  )
GROUP BY ALL
