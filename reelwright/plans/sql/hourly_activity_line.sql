-- uses: clock, mart_film_watch_hourly
SELECT bucket_hour, sum(views)::BIGINT AS total_views, sum(unique_viewers)::BIGINT AS viewer_film_pairs
FROM mart_film_watch_hourly
WHERE bucket_hour > (FROM clock) - INTERVAL 30 DAY
GROUP BY ALL
