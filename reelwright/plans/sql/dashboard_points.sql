-- uses: rule_funnel_stages, hourly_activity_line, top_segments_today, weekend_weekday_split
SELECT 'rule_funnel_stages' AS chart, rule_code AS label, stage AS series, users AS value FROM rule_funnel_stages
UNION ALL
SELECT 'hourly_activity_line', strftime(bucket_hour, '%Y-%m-%d %H:%M'),
       unnest(['total_views', 'viewer_film_pairs']), unnest([total_views, viewer_film_pairs])
FROM hourly_activity_line
UNION ALL
SELECT 'top_segments_today', segment, 'viewers', viewers FROM top_segments_today
UNION ALL
SELECT 'weekend_weekday_split', day_type, 'views', views FROM weekend_weekday_split
