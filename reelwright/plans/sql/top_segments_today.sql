-- uses: clock, dim_users
SELECT row_number() OVER (ORDER BY count(*) DESC, segment)::INTEGER AS place, segment, count(*) AS viewers
FROM (
    SELECT DISTINCT segment_code AS segment, user_id, film_id
    FROM user_events JOIN dim_users USING (user_id)
    WHERE event_type = 'view' AND client_time::DATE = (FROM clock)::DATE
)
GROUP BY segment
QUALIFY place <= 10
