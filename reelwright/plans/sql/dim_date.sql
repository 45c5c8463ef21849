SELECT moment::DATE AS calendar_date, year(moment)::INTEGER AS year, quarter(moment)::INTEGER AS quarter,
       month(moment)::INTEGER AS month, day(moment)::INTEGER AS day, isodow(moment)::INTEGER AS day_of_week,
       week(moment)::INTEGER AS week_of_year, isodow(moment) > 5 AS is_weekend, dayofyear(moment) = 1 AS is_holiday
FROM (
    SELECT unnest(generate_series(make_date(year(min(server_time)), 1, 1), make_date(year(max(server_time)), 12, 31),
                                  INTERVAL 1 DAY)) AS moment
    FROM user_events
)
