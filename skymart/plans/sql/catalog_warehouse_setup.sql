WITH stored(table_name, city_id, temp) AS (
    SELECT 'weather_bronze', city_id, temp FROM flat_bronze
    UNION ALL SELECT 'weather_silver', city_id, temp FROM weather_silver
    UNION ALL SELECT 'load_log', NULL, NULL FROM load_log
    UNION ALL SELECT 'load_log', NULL, NULL FROM range(2)
    UNION ALL SELECT 'dim_date', NULL, NULL FROM range(731)
    UNION ALL SELECT 'dim_time', NULL, NULL FROM range(8)
    UNION ALL SELECT 'dim_city', city_id, NULL FROM current_cities
    UNION ALL SELECT 'fact_daily', city_id, avg(temp) FROM readings GROUP BY city_id, day
    UNION ALL
    SELECT 'fact_slots', city_id, temp
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY city_id, hour // 3 ORDER BY created_on DESC, dt DESC, obs_id DESC
    ) = 1
)
SELECT table_name, city_id, 'orc' AS table_format, count(*) AS stored_rows, avg(temp) AS avg_temp
FROM stored
GROUP BY table_name, city_id
