SELECT city_id, count(*) - count(created_on) AS entries, count(created_on) AS silver_rows,
       max(created_on) AS last_loaded,
       CASE WHEN silver_rows = 0 THEN 'never_seen'
            WHEN entries = 0 THEN 'unlisted'
            WHEN last_loaded < (SELECT max(created_on) - INTERVAL 24 HOURS FROM weather_silver)
            THEN 'stale'
            ELSE 'fresh' END AS state
FROM (SELECT city_id, created_on FROM weather_silver UNION ALL SELECT city_id, NULL FROM listed)
WHERE city_id IS NOT NULL
GROUP BY city_id
