SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY sign_in.created_at DESC NULLS LAST, sign_in.login_id NULLS LAST, position
       ) AS place,
       (place - 1) // 20 + 1 AS page_no, sign_in.*, year(sign_in.created_at)::INTEGER AS login_year
FROM (SELECT user_id, unnest(logins) AS sign_in, generate_subscripts(logins, 1) AS position FROM accounts)
WHERE sign_in IS NOT NULL
