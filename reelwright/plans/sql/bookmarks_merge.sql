SELECT user_id, film_id, min(called_at) AS created_at,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, film_id) AS place,
       (place - 1) // 20 + 1 AS page_no,
       count(*) OVER (PARTITION BY user_id) AS total_bookmarks, (total_bookmarks - 1) // 20 + 1 AS total_pages
FROM community_calls c
WHERE kind = 'bookmark' AND film_id IS NOT NULL
  AND NOT EXISTS (
      FROM community_calls later
      WHERE later.kind = 'unbookmark' AND later.user_id = c.user_id AND later.film_id = c.film_id
        AND (later.called_at, later.call_id) > (c.called_at, c.call_id)
  )
GROUP BY user_id, film_id
