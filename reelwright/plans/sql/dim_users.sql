SELECT user_id, gender, age, country,
       coalesce(gender, 'X') || '_'
       || CASE WHEN age IS NULL THEN 'X' WHEN age < 18 THEN '0-17' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
               WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' ELSE '55+' END
       || '_' || coalesce(country, 'X') AS segment_code,
       created_at AS registered_at, is_demo
FROM accounts
