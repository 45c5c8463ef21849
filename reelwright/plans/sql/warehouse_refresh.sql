-- uses: dim_films, dim_users, dim_genres, dim_date, dispatch_log, mart_user_activity, mart_user_top_genres
-- uses: mart_segment_film_activity, mart_film_watch_hourly, mart_weekend_film_activity, mart_rule_conversion
SELECT unnest([1, 2]) AS refresh_no, table_name, unnest(['rebuilt', 'skipped']) AS outcome, row_count
FROM (
    SELECT 'dim_films' AS table_name, count(*) AS row_count FROM dim_films
    UNION ALL SELECT 'dim_users', count(*) FROM dim_users
    UNION ALL SELECT 'dim_genres', count(*) FROM dim_genres
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dispatch_log', count(*) FROM dispatch_log
    UNION ALL SELECT 'mart_user_activity', count(*) FROM mart_user_activity
    UNION ALL SELECT 'mart_user_top_genres', count(*) FROM mart_user_top_genres
    UNION ALL SELECT 'mart_segment_film_activity', count(*) FROM mart_segment_film_activity
    UNION ALL SELECT 'mart_film_watch_hourly', count(*) FROM mart_film_watch_hourly
    UNION ALL SELECT 'mart_weekend_film_activity', count(*) FROM mart_weekend_film_activity
    UNION ALL SELECT 'mart_rule_conversion', count(*) FROM mart_rule_conversion
)
